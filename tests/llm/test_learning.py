"""Models are trained by a task, so the driver's memory does not depend on what training takes."""

from __future__ import annotations

import os

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tickstream.llm import learning, quality, toxicity


@pytest.fixture
def sample(spark):
    docs = spark.range(300).select(F.col("id").alias("doc_id"), F.concat(F.lit("some words and "), F.when(F.col("id") % 3 == 0, "vile ").otherwise("kind "), "id").alias("text"))
    return learning.labelled_sample(docs.repartition(5), docs.select("doc_id"), (F.col("doc_id") % 3 == 0).cast("int"), F.lit(True), 200)


def test_training_runs_once_and_outside_the_driver(sample):
    process, rows = learning.learn(sample, lambda texts: (os.getpid(), texts.num_rows))
    assert process != os.getpid() and rows == 200


@pytest.mark.parametrize("fit", ["toxicity", "quality"])
def test_no_operator_trains_in_the_driver(spark, scratch, monkeypatch, fit):
    driver, module = os.getpid(), {"toxicity": toxicity, "quality": quality}[fit]
    train = module.train

    def elsewhere(texts: pa.Table):
        assert os.getpid() != driver
        return train(texts)

    monkeypatch.setattr(module, "train", elsewhere)
    rows = [(i, "vile words" if i % 3 == 0 else "kind words", int(i % 3 == 0), i % 2) for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int, quality int")
    docs.select("doc_id", "text").write.parquet(f"{scratch}/documents.parquet")
    docs.select("doc_id", "toxic", "quality").write.parquet(f"{scratch}/labels.parquet")
    job = {"toxicity": toxicity.document_toxicity, "quality": quality.document_quality}[fit]
    assert job(spark, scratch).count() == 60


def test_a_sample_without_rows_still_gives_a_model(sample):
    assert learning.learn(sample.where("false"), lambda texts: (texts.num_rows, texts.column_names)) == (0, ["text", "label"])
