"""Byte-level BPE: texts to token ids and back, with a rank file of the tiktoken library.

The ranks are read once on the driver and broadcast (a vocabulary file of one
or two MB).  Long texts are cut before encoding, only where the split pattern
can't match across: between a character that is no white space and a following
space or line break.  The library's pattern engine overflows on very long runs
of white space, so such a run is encoded as the single match that it is.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from tickstream.llm.steps import limit_batches

#: Contractions, then letters, digits or other signs with one space before them, then white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PIECE_CHARS = 200_000
_SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_CUT = re.compile(rf"(?<=[^{_SPACE}\x1c-\x1f])(?=[ \n])")
_LONG_SPACE = re.compile(rf"[{_SPACE}]{{10000,}}")


@lru_cache(maxsize=4)
def _encodings(rank_file: bytes, pattern: str) -> tuple[tiktoken.Encoding, tiktoken.Encoding]:
    """The encoding of the rank file, and one that takes a run of white space as a whole."""
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines()) if token}
    return (
        tiktoken.Encoding("text", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}),
        tiktoken.Encoding("space", pat_str=r"\s+", mergeable_ranks=ranks, special_tokens={}),
    )


def _pieces(text: str, limit: int) -> Iterator[tuple[bool, str]]:
    """Cuts a text at safe boundaries; true marks a run of white space that is one match."""
    at = 0
    for run in _LONG_SPACE.finditer(text) if len(text) >= 10_000 else ():
        end = run.end() if run.end() == len(text) else run.end() - 1
        yield from ((False, x) for x in _cuts(text[at : run.start()], limit))
        yield True, text[run.start() : end]
        at = end
    yield from ((False, x) for x in _cuts(text[at:], limit))


def _cuts(text: str, limit: int) -> Iterator[str]:
    at = 0
    while len(text) - at > limit and (cut := _CUT.search(text, at + limit)):
        yield text[at : cut.start()]
        at = cut.start()
    if at < len(text):
        yield text[at:]


def encode_text(text: str, rank_file: bytes, pattern: str = PATTERN, limit: int = PIECE_CHARS) -> list[int]:
    """The token ids of one text, the same for every ``limit``."""
    whole, space = _encodings(rank_file, pattern)
    ids: list[int] = []
    for is_space, piece in _pieces(text, limit):
        ids += (space if is_space else whole).encode_ordinary(piece)
    return ids


def encode(docs: DataFrame, rank_path: str, id_col: str = "doc_id", text_col: str = "text", pattern: str = PATTERN) -> DataFrame:
    """Encodes every text: ``id_col`` and ``token_ids``, little-endian unsigned 32-bit integers.

    A null or empty text has no ids.  Repeated rows are each encoded; other
    columns are ignored.
    """
    limit_batches(docs.sparkSession)
    with open(rank_path, "rb") as f:
        ranks = docs.sparkSession.sparkContext.broadcast(f.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a in range(0, batch.num_rows, 256):
                part = batch.slice(a, 256)
                ids = [np.array(encode_text(t.as_py() or "", ranks.value, pattern), "<u4").tobytes() for t in part.column(1)]
                yield pa.record_batch([part.column(0), pa.array(ids, pa.binary())], names=["id", "token_ids"])

    kind = docs.select(docs[id_col].alias("id")).schema[0].dataType.simpleString()
    return docs.select(docs[id_col].alias("id"), docs[text_col].alias("text")).mapInArrow(run, f"id {kind}, token_ids binary").withColumnRenamed("id", id_col)


def decode(tokens: DataFrame, rank_path: str, ids_col: str = "token_ids") -> DataFrame:
    """Adds ``decoded``, the raw bytes that the ids stand for; they need not be whole characters.

    Null ids give null bytes.  An existing ``decoded`` column is replaced.
    """
    limit_batches(tokens.sparkSession)
    with open(rank_path, "rb") as f:
        ranks = tokens.sparkSession.sparkContext.broadcast(f.read())
    tokens = tokens.drop("decoded")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        whole, _ = _encodings(ranks.value, PATTERN)
        for batch in batches:
            for a in range(0, batch.num_rows, 256):
                part = batch.slice(a, 256)
                ids = (x.as_py() for x in part.column(part.schema.get_field_index(ids_col)))
                texts = [None if x is None else whole.decode_bytes(np.frombuffer(x, "<u4").tolist()) for x in ids]
                yield pa.record_batch([*part.columns, pa.array(texts, pa.binary())], names=[*part.schema.names, "decoded"])

    schema = StructType([*tokens.schema, StructField("decoded", BinaryType())])
    return tokens.mapInArrow(run, schema)


def document_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts and digests of every document: of its ids, and of the bytes they decode to."""
    ranks = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    tokens = decode(encode(spark.read.parquet(f"{data_dir}/documents.parquet"), ranks), ranks)
    return tokens.select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
