"""Token ids as flat binary files that a training job can map into memory.

A folder holds, per part, in ascending order of document id:

* ``part-00000.bin``: the ids of all documents, one after the other, as unsigned
  little-endian integers of 16 bits, or 32 where the vocabulary needs them;
* ``part-00000.off``: 64-bit offsets, where each document starts in the part, and its end;
* ``part-00000.doc``: the documents' ids as 64-bit integers.

``index.json`` lists the parts with their bases, the number of ids and documents
before each part: prefix sums over one short row per part.

Texts are encoded by the tokenizers library.  A byte-level vocabulary never
joins a character and a following white space, so a batch is cut there and each
distinct chunk is encoded once.  Other vocabularies get whole texts.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from tickstream.llm import words
from tickstream.session import work_dir

#: Chunks that a worker remembers; beyond, it starts anew.
CACHED = 2_000_000
_CHUNK_BASE = 0xC2B2AE3D27D4EB4F
_BLANK = words.byte_set((0x09, 0x0D), (0x20, 0x20))
_LETTER = words.byte_set((0x41, 0x5A), (0x61, 0x7A))
_PART = "part int, docs long, tokens long"


class BatchEncoder:
    """Encodes many texts at once and keeps the ids of the chunks it has seen.

    Known chunks lie in arrays sorted by their hash, so a batch looks up all of its
    distinct chunks at once and only new ones reach the tokenizer, in one call.
    """

    def __init__(self, tokenizer: str):
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.tokenizer.encode_special_tokens = True
        parts = json.loads(tokenizer)
        before = parts.get("pre_tokenizer") or {}
        self.by_chunk = (
            parts.get("normalizer") is None and before.get("type") == "ByteLevel" and not before.get("add_prefix_space") and before.get("use_regex", True)
        )
        self._forget()

    def _forget(self) -> None:
        self.keys, self.start, self.size, self.ids = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint32)

    def _encode_chunks(self, chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all chunks, one after the other, and their numbers.

        A plain word is one piece for the model, which then needs no splitting; it writes a space as ``Ġ``.
        """
        tokenize = self.tokenizer.model.tokenize
        ids = [[t.id for t in tokenize(c.replace(" ", "Ġ"))] if c.isascii() and c[c[0] == " " :].isalpha() else None for c in chunks]
        others = [i for i, found in enumerate(ids) if found is None]
        encoded = self.tokenizer.encode([chunks[i] for i in others], is_pretokenized=True, add_special_tokens=False)
        ends = np.cumsum(np.bincount(np.array(encoded.word_ids, np.int64), minlength=len(others))).tolist()
        flat = encoded.ids
        for i, start, end in zip(others, [0, *ends], ends, strict=False):
            ids[i] = flat[start:end]
        size = np.fromiter(map(len, ids), np.int64, len(ids))
        return np.fromiter(chain.from_iterable(ids), np.uint32, int(size.sum())), size

    def _learn(self, keys: np.ndarray, chunks: list[str]) -> None:
        """Encodes new chunks and files their ids under their keys."""
        ids, size = self._encode_chunks(chunks)
        start = len(self.ids) + np.cumsum(size) - size
        order = np.argsort(keys)
        at = np.searchsorted(self.keys, keys[order])
        self.ids = np.concatenate((self.ids, ids))
        self.keys, self.start, self.size = (
            np.insert(old, at, new[order]) for old, new in ((self.keys, keys), (self.start, start), (self.size, size))
        )

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts that ``offsets`` marks in ``data``, and the number of ids of each text."""
        if not self.by_chunk:
            raw = data.tobytes()
            texts = [raw[a:b].decode() for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
            ids = [e.ids for e in self.tokenizer.encode_batch(texts, add_special_tokens=False)]
            return np.array([i for x in ids for i in x], np.uint32), np.array([len(x) for x in ids], np.int64)
        start, end = _chunks(data, offsets)
        if not len(start):
            return np.zeros(0, np.uint32), np.zeros(len(offsets) - 1, np.int64)
        codes, distinct = pd.factorize(words.hash_ranges(words._BYTE_VALUES[data], start, end, _CHUNK_BASE))
        if len(self.keys) > CACHED:
            self._forget()
        at = np.searchsorted(self.keys, distinct)
        new = np.flatnonzero(np.append(self.keys, np.uint64(0))[at] != distinct) if len(self.keys) else np.arange(len(distinct))
        if len(new):
            first = np.empty(len(distinct), np.int64)
            first[codes[::-1]] = np.arange(len(codes) - 1, -1, -1)
            raw = data.tobytes()
            self._learn(distinct[new], [raw[a:b].decode() for a, b in zip(start[first[new]].tolist(), end[first[new]].tolist(), strict=True)])
            at = np.searchsorted(self.keys, distinct)
        known = at[codes]
        n = self.size[known]
        ends = np.cumsum(n)
        take = np.arange(ends[-1]) + np.repeat(self.start[known] - (ends - n), n)
        totals = np.concatenate(([0], ends))[np.searchsorted(start, offsets)]
        return self.ids[take], np.diff(totals)


def _chunks(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Cuts texts where a white space follows a character that surely is none, and where a word of ASCII letters ends."""
    blank = _BLANK[data]
    cut = np.zeros(len(data) + 1, bool)
    unsure = blank | ((data >= 0x1C) & (data <= 0x1F))
    unsure[1:] |= (data[1:] >= 0x80) & (data[:-1] == 0xC2)  # no-break space and next line
    unsure[2:] |= (data[2:] >= 0x80) & (data[:-2] >= 0xE1) & (data[:-2] <= 0xE3)  # the other wide spaces
    cut[1:-1] = (blank[1:] & ~unsure[:-1]) | (_LETTER[data[:-1]] & ~_LETTER[data[1:]] & (data[1:] < 0x80))
    cut[offsets] = True
    at = np.flatnonzero(cut)
    return at[:-1], at[1:]


@lru_cache(maxsize=2)
def _encoder(tokenizer: str) -> BatchEncoder:
    return BatchEncoder(tokenizer)


def _write(file_system: fs.FileSystem, path: str, attempt: str, chunks: Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> tuple[int, int]:
    """Writes one part under names of this attempt, then gives the files their own names."""
    docs = tokens = 0
    names = {kind: f"{path}.{kind}" for kind in ("bin", "off", "doc")}
    with (
        file_system.open_output_stream(names["bin"] + attempt) as ids_file,
        file_system.open_output_stream(names["off"] + attempt) as offset_file,
        file_system.open_output_stream(names["doc"] + attempt) as doc_file,
    ):
        offset_file.write(np.zeros(1, "<u8").tobytes())
        for doc_ids, ids, sizes in chunks:
            ids_file.write(ids.tobytes())
            offset_file.write((tokens + np.cumsum(sizes)).astype("<u8").tobytes())
            doc_file.write(doc_ids.astype("<i8").tobytes())
            docs, tokens = docs + len(sizes), tokens + len(ids)
    for name in names.values():
        file_system.move(name + attempt, name)
    return docs, tokens


def write_token_files(
    docs: DataFrame, folder: str, tokenizer_path: str, end_id: int | None = 0, id_col: str = "doc_id", text_col: str = "text"
) -> None:
    """Encodes every text into ``folder``, a path or URI that every executor can write to.

    A null text counts as empty; ``end_id`` follows each document unless it is
    None.  Repeated ids stay, next to each other; a null id is stored as the
    smallest 64-bit integer and comes first.  An empty table gives an index
    without parts.  Other columns are ignored.  A task that is run again writes
    the same files anew.
    """
    spark = docs.sparkSession
    with open(tokenizer_path, encoding="utf-8") as f:
        text = f.read()
    tokenizer = spark.sparkContext.broadcast(text)
    dtype = "<u2" if Tokenizer.from_str(text).get_vocab_size() <= 1 << 16 else "<u4"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def chunks() -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
            encoder = _encoder(tokenizer.value)
            for batch in batches:
                doc_ids = batch.column(0).fill_null(-(1 << 63)).to_numpy(zero_copy_only=False)
                for a, b, data, offsets in words.text_slices(batch.column(1)):
                    ids, sizes = encoder.encode(data, offsets)
                    if end_id is not None:
                        ids = np.insert(ids, np.cumsum(sizes), end_id)
                        sizes = sizes + 1
                    yield doc_ids[a:b], ids.astype(dtype), sizes

        task = TaskContext.get()
        part = task.partitionId()
        file_system, base = fs.FileSystem.from_uri(folder)
        file_system.create_dir(base, recursive=True)
        n_docs, n_tokens = _write(file_system, f"{base}/part-{part:05}", f".{task.taskAttemptId()}", chunks())
        yield pa.record_batch([pa.array([part], pa.int32()), pa.array([n_docs]), pa.array([n_tokens])], names=["part", "docs", "tokens"])

    rows = docs.select(docs[id_col].cast("long").alias("id"), docs[text_col].alias("text"))
    parts = rows.repartitionByRange("id").sortWithinPartitions("id", "text").mapInArrow(run, _PART).collect()
    parts = sorted(p for p in parts if p.docs)
    index, docs_before, tokens_before = [], 0, 0
    for p in parts:
        index.append({"part": p.part, "docs": p.docs, "tokens": p.tokens, "docs_before": docs_before, "tokens_before": tokens_before})
        docs_before, tokens_before = docs_before + p.docs, tokens_before + p.tokens
    file_system, base = fs.FileSystem.from_uri(folder)
    file_system.create_dir(base, recursive=True)
    with file_system.open_output_stream(f"{base}/index.json") as f:
        f.write(json.dumps({"dtype": dtype, "parts": index}).encode())


def read_index(folder: str) -> dict:
    """The folder's ``index.json``."""
    file_system, base = fs.FileSystem.from_uri(folder)
    with file_system.open_input_stream(f"{base}/index.json") as f:
        return json.loads(f.read())


def map_part(folder: str, part: int, dtype: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document ids, offsets and token ids of a part; mapped into memory where the folder is a mounted disk."""
    file_system, base = fs.FileSystem.from_uri(folder)
    columns = []
    for kind, of in (("doc", "<i8"), ("off", "<u8"), ("bin", dtype)):
        path = f"{base}/part-{part:05}.{kind}"
        if isinstance(file_system, fs.LocalFileSystem):
            columns.append(np.memmap(path, of, "r") if os.path.getsize(path) else np.zeros(0, of))
        else:
            with file_system.open_input_stream(path) as f:
                columns.append(np.frombuffer(f.read(), of))
    return columns[0], columns[1], columns[2]


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """One row per stored document: ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32``.

    ``start`` counts the ids of all documents before it in the folder and
    ``ids_crc32`` is the unsigned crc32 of its ids as little-endian unsigned
    32-bit integers.
    """
    index = read_index(folder)
    schema = "doc_id long, start long, n_tokens long, ids_crc32 long"
    if not index["parts"]:
        return spark.createDataFrame([], schema)
    dtype = index["dtype"]
    parts = spark.createDataFrame([(p["part"], p["tokens_before"]) for p in index["parts"]], "part int, base long")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                doc_ids, offsets, ids = map_part(folder, row["part"], dtype)
                for a in range(0, len(doc_ids), 4096):
                    at = offsets[a : a + 4097].astype(np.int64)
                    sums = [zlib.crc32(ids[s:e].astype("<u4").tobytes()) for s, e in zip(at[:-1], at[1:], strict=True)]
                    columns = [np.array(doc_ids[a : a + 4096]), at[:-1] + row["base"], np.diff(at), np.array(sums, np.int64)]
                    yield pa.record_batch([pa.array(c) for c in columns], names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return parts.repartition(len(index["parts"])).mapInArrow(run, schema)


def document_token_files(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Writes the folder's documents as token files and returns what reading them back gives."""
    folder = work_dir(spark, "token_files")
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    write_token_files(spark.read.parquet(f"{data_dir}/documents.parquet"), folder, tokenizer)
    return read_token_files(spark, folder)
