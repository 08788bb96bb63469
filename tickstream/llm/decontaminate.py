"""Benchmark decontamination with suffix arrays over the training texts.

Each task cuts its documents into shards of some megabytes and makes a suffix
array of each: the word positions at which a test text could match, sorted by
the words that follow.  Every suffix of every test text is looked up there by
binary search; hits that continue each other are joined into the longest
verbatim matches, with their places in both texts.  Documents never move between
machines; only the test texts are sent to every task, in blocks of a fixed size.

Words are lower-cased (A-Z) runs of ASCII letters, digits and non-ASCII
characters.  A match has at least ``window`` words, or a whole test text that is
shorter.  Positions whose next words do not all occur in some test text can't
match and are left out of the array, which loses nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickstream.llm import words
from tickstream.llm.steps import limit_batches, write_step
from tickstream.session import work_dir

WINDOW = 10
TEST_BYTES = 32 << 20
_MATCHES = "array<struct<item_id:string,doc_start:int,item_start:int,length:int>>"


@dataclass
class TestSuffixes:
    """The suffixes of all test texts with matches of one length, as word numbers of an own vocabulary."""

    size: int
    vocabulary: np.ndarray  #: sorted word hashes; a word's number is its place, counted from 1
    keys: np.ndarray  #: distinct first ``size`` words of the suffixes, sorted
    first: np.ndarray  #: where the suffixes with each key begin in the two next arrays
    item: np.ndarray
    start: np.ndarray


def _keys(numbers: np.ndarray, at: np.ndarray, size: int) -> np.ndarray:
    """The next ``size`` word numbers of each position as one sortable byte string."""
    out = np.empty((len(at), size), ">u4")
    for i in range(size):
        out[:, i] = numbers[at + i]
    return np.ascontiguousarray(out).view(f"S{4 * size}").ravel()


def test_suffixes(texts: list[str | None], window: int = WINDOW) -> list[TestSuffixes]:
    """Prepares test texts: one entry for all with ``window`` words or more, one for each shorter length."""
    found: dict[int, list[tuple[words.Words, np.ndarray, int]]] = {}
    for first, _, data, offsets in words.text_slices(pa.array(texts, pa.string())):
        w = words.split_words(data, offsets, words.ALPHANUMERIC, lower=True)
        lengths = np.diff(w.first)
        for size in np.unique(np.minimum(lengths[lengths > 0], window)):
            found.setdefault(int(size), []).append((w, np.flatnonzero(np.minimum(lengths, window) == size), first))
    out = []
    for size, runs in sorted(found.items()):
        hashes, items, starts, begins, total = [], [], [], [], 0
        for w, rows, before in runs:
            for row in rows:
                a, b = w.first[row], w.first[row + 1]
                hashes.append(w.hash[a:b])
                begins.append(total + np.arange(b - a - size + 1))
                items.append(np.full(b - a - size + 1, before + row))
                starts.append(np.arange(b - a - size + 1))
                total += b - a
        every = np.concatenate(hashes)
        vocabulary = np.unique(every)
        numbers = np.searchsorted(vocabulary, every) + 1
        keys, key_of = np.unique(_keys(numbers, np.concatenate(begins), size), return_inverse=True)
        order = np.argsort(key_of, kind="stable")
        counts = np.concatenate(([0], np.cumsum(np.bincount(key_of, minlength=len(keys)))))
        out.append(TestSuffixes(size, vocabulary, keys, counts, np.concatenate(items)[order], np.concatenate(starts)[order]))
    return out


def _word_numbers(hashes: np.ndarray, vocabulary: np.ndarray) -> np.ndarray:
    """The number of each word in the vocabulary, 0 for a word that is not in it."""
    low = np.zeros(1 << 20, bool)
    low[vocabulary & np.uint64(0xFFFFF)] = True
    numbers = np.zeros(len(hashes), np.uint32)
    maybe = np.flatnonzero(low[hashes & np.uint64(0xFFFFF)])
    place = np.minimum(np.searchsorted(vocabulary, hashes[maybe]), len(vocabulary) - 1)
    hit = vocabulary[place] == hashes[maybe]
    numbers[maybe[hit]] = place[hit] + 1
    return numbers


def shard_matches(w: words.Words, tests: list[TestSuffixes]) -> pd.DataFrame:
    """All longest matches in one shard: row, doc_start, item, item_start and length, in words."""
    found = []
    for t in tests:
        if len(w) < t.size:
            continue
        numbers = _word_numbers(w.hash, t.vocabulary)
        known = np.concatenate(([0], np.cumsum(numbers > 0)))
        at = np.flatnonzero((known[t.size :] - known[: -t.size] == t.size) & (w.row[: len(w) - t.size + 1] == w.row[t.size - 1 :]))
        keys = _keys(numbers, at, t.size)
        order = np.argsort(keys, kind="stable")
        suffixes, keys = at[order], keys[order]
        low, high = np.searchsorted(keys, t.keys, "left"), np.searchsorted(keys, t.keys, "right")
        key = np.repeat(np.arange(len(t.keys)), high - low)
        if not len(key):
            continue
        place = suffixes[np.arange(len(key)) + np.repeat(low - np.cumsum(high - low) + (high - low), high - low)]
        copies = (t.first[1:] - t.first[:-1])[key]
        place, n = np.repeat(place, copies), int(copies.sum())
        test = np.arange(n) + np.repeat(t.first[key] - np.cumsum(copies) + copies, copies)
        item, start = t.item[test], t.start[test]
        order = np.lexsort((place, place - start, item))
        place, item, start = place[order], item[order], start[order]
        new = np.ones(n, bool)
        new[1:] = (item[1:] != item[:-1]) | (place[1:] != place[:-1] + 1) | (start[1:] != start[:-1] + 1) | (w.row[place[1:]] != w.row[place[:-1]])
        begins = np.flatnonzero(new)
        length = np.diff(np.append(begins, n)) + t.size - 1
        row = w.row[place[begins]]
        found.append(pd.DataFrame({"row": row, "doc_start": place[begins] - w.first[row], "item": item[begins], "item_start": start[begins], "length": length}))
    columns = ["row", "doc_start", "item", "item_start", "length"]
    return pd.concat(found, ignore_index=True) if found else pd.DataFrame({c: np.zeros(0, np.int64) for c in columns})


def _covered(matches: list[dict]) -> int:
    """The number of words inside any match."""
    total = reached = 0
    for start, length in sorted((m["doc_start"], m["length"]) for m in matches):
        total += max(0, start + length - max(start, reached))
        reached = max(reached, start + length)
    return total


def find_matches(
    docs: DataFrame, tests: DataFrame, window: int = WINDOW, text_col: str = "text", item_col: str = "item_id", test_text_col: str = "text", test_bytes: int = TEST_BYTES
) -> DataFrame:
    """Adds ``n_words``, ``n_hit`` and ``matches`` to every row of ``docs``.

    ``n_hit`` counts the words inside any match; ``matches`` lists the longest
    verbatim matches as (item_id, doc_start, item_start, length), in words.  A
    null text has no words, on either side; a null item id is listed as an empty
    string, and repeated rows are each looked up.  Columns of ``docs`` that have
    these three names are replaced.
    """
    spark = docs.sparkSession
    limit_batches(spark)
    total = tests.agg(F.sum(F.octet_length(tests[test_text_col]))).first()[0] or 0
    blocks = total // test_bytes + 1
    kept = docs.drop("n_words", "n_hit", "matches")
    schema = StructType([*kept.schema, *StructType.fromDDL(f"n_words long, n_hit long, matches {_MATCHES}")])
    numbered = tests.select(F.coalesce(tests[item_col].cast("string"), F.lit("")).alias("item"), tests[test_text_col].alias("text"))
    rows, folder = kept, work_dir(spark, "decontaminate")
    for block in range(blocks):
        part = numbered.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).collect()
        sent = spark.sparkContext.broadcast(([r.item for r in part], test_suffixes([r.text for r in part], window)))
        rows = rows.mapInArrow(_looked_up(sent, text_col), schema)
        if block < blocks - 1:  # an executor holds one block of tests at a time
            rows = write_step(rows, f"{folder}/{block}")
            sent.destroy()
    return rows


def _looked_up(sent, text_col: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, tests = sent.value
        kind = pa.list_(pa.struct([("item_id", pa.string()), ("doc_start", pa.int32()), ("item_start", pa.int32()), ("length", pa.int32())]))
        for batch in batches:
            names = batch.schema.names
            earlier = batch.column(names.index("matches")) if "matches" in names else None
            keep = [i for i, name in enumerate(names) if name not in ("n_words", "n_hit", "matches")]
            for a, b, data, offsets in words.text_slices(batch.column(names.index(text_col))):
                w = words.split_words(data, offsets, words.ALPHANUMERIC, lower=True)
                matches: list[list[dict]] = earlier.slice(a, b - a).to_pylist() if earlier is not None else [[] for _ in range(b - a)]
                for row, doc_start, item, item_start, length in shard_matches(w, tests).itertuples(index=False):
                    matches[row].append({"item_id": items[item], "doc_start": doc_start, "item_start": item_start, "length": length})
                own = [batch.column(i).slice(a, b - a) for i in keep]
                added = [pa.array(np.diff(w.first)), pa.array([_covered(m) for m in matches], pa.int64()), pa.array(matches, kind)]
                yield pa.record_batch([*own, *added], names=[*(names[i] for i in keep), "n_words", "n_hit", "matches"])

    return run


def drop_contaminated(docs: DataFrame, tests: DataFrame, window: int = WINDOW) -> DataFrame:
    """The rows of ``docs`` without any match, with their own columns; see ``find_matches``."""
    marked = docs.toDF(*(f"__{c}" for c in docs.columns))
    return find_matches(marked, tests, window, "__text").where("n_hit = 0").drop("n_words", "n_hit", "matches").toDF(*docs.columns)


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document of the folder, its words inside benchmark passages and the items they come from."""
    docs, tests = (spark.read.parquet(f"{data_dir}/{t}.parquet") for t in ("documents", "benchmark"))
    found = find_matches(docs.select("doc_id", "text"), tests)
    items = F.array_sort(F.array_distinct(F.transform("matches", lambda m: m["item_id"])))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
