"""From raw documents to token ids: five stages, each over all that the one before kept.

A stage takes (spark, docs, data folder) and returns a DataFrame, which is
written as Parquet and read again as the next stage's documents.  The first four
keep whole rows of ``documents``; the last encodes them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tickstream.llm.byte_bpe import decode, encode
from tickstream.llm.decontaminate import drop_contaminated
from tickstream.llm.exact_dedup import drop_copies
from tickstream.llm.jaccard_join import drop_near_copies
from tickstream.llm.toxicity import drop_toxic
from tickstream.session import work_dir


def without_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that the toxicity model rejects; it learns from the folder's labels."""
    return drop_toxic(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))


def without_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group of equal texts."""
    return drop_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group of near copies."""
    return drop_near_copies(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that hold a passage of the folder's benchmark texts."""
    return drop_contaminated(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def to_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encodes the documents and keeps the bytes that the ids decode to beside them."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return decode(encode(docs, ranks), ranks)


STAGES = [
    ("toxicity", without_toxic),
    ("exact_dedup", without_copies),
    ("ngram_jaccard_join", without_near_copies),
    ("benchmark_decontamination", without_benchmarks),
    ("byte_bpe", to_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the folder's documents and returns the last one's result."""
    root = work_dir(spark, "corpus_pipeline")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{root}/{name}")
        docs = spark.read.parquet(f"{root}/{name}")
    return docs
