"""Removal of long word sequences that an earlier document already has.

Every window of ``WINDOW`` words is an edge of a De Bruijn graph over the
corpus.  Neighbouring windows that hold the same least k-mer make a path piece,
about twenty windows long, and equal pieces of all documents compact into one
row with the smallest document that has it.  Where all pieces with one k-mer are
equal, the path does not branch there and the row answers for all its windows.
Where they differ, the pieces are read again at their source coordinates and cut
into single windows, which are compared one by one.  The answers go back by
joins to every place the pieces came from.

Two windows count as equal when two 64-bit hashes agree.  Windows that repeat in
no other document never leave their piece, so what is shuffled is a small part of
the words, and a passage held by a third of all documents is one row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickstream.llm import words
from tickstream.session import work_dir

WINDOW = 50


def _least_kmers(w: words.Words, window: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The first word of every window and the least k-mer hash inside it."""
    at, hashes = words.hash_windows(w, k, second=True)
    least = np.full(len(w), np.iinfo(np.uint64).max, np.uint64)
    least[at] = hashes
    count, span = window - k + 1, 1
    while 2 * span <= count:
        least[:-span] = np.minimum(least[:-span], least[span:])
        span *= 2
    if count > span:
        least[: span - count] = np.minimum(least[: span - count], least[count - span :])
    starts = np.flatnonzero(w.row[: len(w) - window + 1] == w.row[window - 1 :]) if len(w) >= window else np.zeros(0, np.int64)
    return starts, least[starts]


def _find_pieces(window: int, k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, checks = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
            for first, _, data, offsets in words.text_slices(batch.column(2)):
                w = words.split_words(data, offsets, words.SPACED)
                at, kmer = _least_kmers(w, window, k)
                new = np.ones(len(at), bool)
                new[1:] = (kmer[1:] != kmer[:-1]) | (at[1:] != at[:-1] + 1)
                begins = np.flatnonzero(new)
                n = np.diff(np.append(begins, len(at)))
                start = at[begins]
                content = words.hash_ranges(w.hash, start, start + n + window - 1, words._WORD_BASE)
                row = w.row[start]
                columns = [kmer[begins].view(np.int64), content.view(np.int64), ids[first + row], checks[first + row], (start - w.first[row]).astype(np.int32), n.astype(np.int32)]
                yield pa.record_batch([pa.array(c) for c in columns], names=["kmer", "piece", "id", "check", "start", "n"])

    return run


def _cut_pieces(window: int):
    """Reads pieces again at their source and returns their windows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in words.text_slices(batch.column(0)):
                w = words.split_words(data, offsets, words.SPACED)
                places = batch.column(1).slice(first, last - first)
                rows = np.repeat(np.arange(last - first), places.value_lengths().to_numpy())
                place = places.flatten()
                kmer, piece, start, n, owner = (place.field(i).to_numpy() for i in range(5))
                offset = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
                at = np.repeat(w.first[rows] + start, n) + offset
                order = np.argsort(at, kind="stable")
                hashes = np.empty(len(at), np.uint64)
                hashes[order] = words.hash_ranges(w.hash, at[order], at[order] + window, words._WORD_BASE)
                columns = [np.repeat(kmer, n), np.repeat(piece, n), hashes.view(np.int64), offset.astype(np.int32), np.repeat(owner, n)]
                yield pa.record_batch([pa.array(c) for c in columns], names=["kmer", "piece", "win", "at", "first_id"])

    return run


def _keep_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Joins the words outside all spans by single spaces."""
    for batch in batches:
        for first, last, data, offsets in words.text_slices(batch.column(1)):
            w = words.split_words(data, offsets, words.SPACED)
            spans = batch.column(2).slice(first, last - first)
            rows = np.repeat(np.arange(last - first), spans.value_lengths().fill_null(0).to_numpy())
            span = spans.flatten()
            change = np.zeros(len(w) + 1, np.int64)
            np.add.at(change, w.first[rows] + span.field(0).to_numpy(), 1)
            np.add.at(change, w.first[rows] + span.field(1).to_numpy(), -1)
            kept = np.cumsum(change)[:-1] == 0
            start, end, row = w.start[kept], w.end[kept], w.row[kept]
            mark = np.zeros(len(data) + 1, np.int8)
            mark[start] = 1
            np.add.at(mark, end, -1)
            inside = np.cumsum(mark[:-1], dtype=np.int8).astype(bool)
            follows = np.zeros(len(row), bool)
            follows[:-1] = row[1:] == row[:-1]
            out = data.copy()
            out[end[follows]] = 0x20
            inside[end[follows]] = True
            sizes = np.concatenate(([0], np.cumsum(inside)))[offsets]
            text = pa.LargeStringArray.from_buffers(last - first, pa.py_buffer(sizes.astype(np.int64)), pa.py_buffer(out[inside].tobytes()))
            n_words = np.diff(w.first)
            n_kept = np.bincount(row, minlength=last - first)
            yield pa.record_batch(
                [batch.column(0).slice(first, last - first), pa.array(n_words), pa.array(n_words - n_kept), text.cast(pa.string())],
                names=["id", "n_words", "n_removed", "kept_text"],
            )


def remove_repeats(docs: DataFrame, window: int = WINDOW, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Removes each word covered by a window that also starts in a document with a smaller id.

    Returns ``id_col``, ``n_words``, ``n_removed`` and ``kept_text``, the kept
    words joined by one space, for every row.  Words are split at white space and
    left as they are.  Windows are judged on the input.  A null text has no
    words; a null id counts as larger than all others; rows that share an id
    never remove anything from each other.  Other columns are ignored.
    """
    spark = docs.sparkSession
    root = work_dir(spark, "repeated_spans")
    k = max(1, window // 4)
    id_order = F.coalesce(docs[id_col].cast("long"), F.lit((1 << 63) - 1))
    texts = docs.select(id_order.alias("id"), F.hash(docs[text_col]).alias("check"), docs[text_col].alias("text"))
    texts.mapInArrow(_find_pieces(window, k), "kmer long, piece long, id long, check int, start int, n int").write.parquet(f"{root}/pieces")
    pieces = spark.read.parquet(f"{root}/pieces")

    source = F.min(F.struct("id", "check", "start", "n")).alias("source")
    distinct = pieces.groupBy("kmer", "piece").agg(source, F.max("id").alias("last_id"))
    by_kmer = Window.partitionBy("kmer")
    counted = distinct.withColumns({"pieces": F.count("*").over(by_kmer), "least": F.min("source.id").over(by_kmer), "most": F.max("last_id").over(by_kmer)})
    counted.where("least < most").select("kmer", "piece", "source", "pieces").write.parquet(f"{root}/repeated")
    repeated = spark.read.parquet(f"{root}/repeated")

    straight = repeated.where("pieces = 1").select("kmer", "piece", F.lit(0).alias("low"), (F.col("source.n") - 1).alias("high"), F.col("source.id").alias("first_id"))
    place = F.struct("kmer", "piece", "source.start", "source.n", F.col("source.id").alias("owner"))
    places = repeated.where("pieces > 1").groupBy("source.id", "source.check").agg(F.collect_list(place).alias("places"))
    cut = texts.join(places, ["id", "check"]).select("text", "places").mapInArrow(_cut_pieces(window), "kmer long, piece long, win long, at int, first_id long")
    cut.write.parquet(f"{root}/windows")
    windows = spark.read.parquet(f"{root}/windows")
    firsts = windows.groupBy("kmer", "win").agg(F.min("first_id").alias("first"))
    # Runs of neighbouring windows with the same first document become one range.
    answered = windows.drop("first_id").join(firsts, ["kmer", "win"]).distinct()
    run = F.col("at") - F.row_number().over(Window.partitionBy("kmer", "piece", "first").orderBy("at"))
    branched = answered.withColumn("run", run).groupBy("kmer", "piece", "first", "run").agg(F.min("at").alias("low"), F.max("at").alias("high"))
    ranges = straight.union(branched.select("kmer", "piece", "low", "high", "first"))

    found = pieces.join(ranges, ["kmer", "piece"]).where("first_id < id")
    span = F.struct((F.col("start") + F.col("low")).alias("low"), (F.col("start") + F.col("high") + window).alias("high"))
    spans = found.groupBy("id", "check").agg(F.collect_set(span).alias("spans"))
    marked = docs.select(docs[id_col].alias("own_id"), id_order.alias("id"), F.hash(docs[text_col]).alias("check"), docs[text_col].alias("text")).join(spans, ["id", "check"], "left")
    kind = marked.schema["own_id"].dataType.simpleString()
    kept = marked.select("own_id", "text", "spans").mapInArrow(_keep_words, f"id {kind}, n_words long, n_removed long, kept_text string")
    return kept.withColumnRenamed("id", id_col)


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document of the folder repeats earlier ones, and a digest of the rest."""
    kept = remove_repeats(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
