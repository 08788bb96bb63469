"""Labelled samples for the text classifiers of this subpackage."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickstream.llm.steps import limit_batches

Model = TypeVar("Model")
#: Bytes of text that a sample may have; a single text may have a hundredth of it.
SAMPLE_BYTES = 32 << 20


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label: Column, where: Column, most: int, most_bytes: int = SAMPLE_BYTES, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """At most ``most`` labelled texts of ``most_bytes`` in all, in one partition: columns ``text`` and ``label``.

    Rows are taken in the order of a hash of their id, so the sample is spread
    evenly and the same in every run.  Rows with a null id or label are left out;
    a null text counts as empty.
    """
    chosen = labels.where(where).select(labels[id_col].alias("id"), label.alias("label")).where("id is not null and label is not null")
    chosen = chosen.orderBy(F.xxhash64("id"), "id", "label").limit(most)
    texts = docs.select(docs[id_col].alias("id"), F.coalesce(docs[text_col], F.lit("")).alias("text"))
    short = texts.where(F.octet_length("text") <= most_bytes // 100).join(F.broadcast(chosen), "id")
    # The window sees the chosen rows only, so it needs no partitions.
    total = F.sum(F.octet_length("text").cast("long")).over(Window.partitionBy(F.lit(0)).orderBy(F.xxhash64("id"), "text").rowsBetween(Window.unboundedPreceding, 0))
    return short.withColumn("total", total).where(F.col("total") <= most_bytes).coalesce(1).sortWithinPartitions("total").select("text", "label")


def learn(sample: DataFrame, train: Callable[[pa.Table], Model]) -> Model:
    """Trains on a sample of one partition, in a task; the driver gets the finished model only.

    Training takes many times the memory of the sample, which executors have and the driver may not.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if rows := list(batches):
            yield pa.record_batch([pa.array([pickle.dumps(train(pa.Table.from_batches(rows)))], pa.binary())], names=["model"])

    limit_batches(sample.sparkSession)
    for model in sample.mapInArrow(run, "model binary").toArrow()["model"]:
        return pickle.loads(model.as_buffer())
    return train(pa.table({"text": pa.array([], pa.string()), "label": pa.array([], pa.int64())}))
