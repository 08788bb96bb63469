"""Long texts reach Python in batches of bounded size, so an executor's memory does not depend on their length."""

from __future__ import annotations

import os

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tickstream.llm import byte_bpe, decontaminate, exact_dedup, jaccard_join, steps, toxicity

RANKS = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.tiktoken")
NO_LABELS = pa.table({"text": pa.array([], pa.string()), "label": pa.array([], pa.int32())})
OPERATORS = {
    "score": lambda docs: toxicity.score(docs, toxicity.train(NO_LABELS)),
    "find_copies": exact_dedup.find_copies,
    "find_near_copies": jaccard_join.find_near_copies,
    "find_matches": lambda docs: decontaminate.find_matches(docs, docs, item_col="doc_id"),
    "encode": lambda docs: byte_bpe.encode(docs, RANKS),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_batches_of_long_texts_stay_small(spark, name):
    def sizes(batches):
        for batch in batches:
            yield pa.record_batch([pa.array([batch.nbytes])], names=["size"])

    spark.conf.unset("spark.sql.execution.arrow.maxBytesPerBatch")
    assert OPERATORS[name](spark.createDataFrame([(1, "a few words")], "doc_id long, text string")).count() == 1
    long = spark.range(0, 2000, 1, 1).select(F.repeat(F.lit("word "), 2000).alias("text"))
    found = [r.size for r in long.mapInArrow(sizes, "size long").collect()]
    assert sum(found) > 20_000_000 and max(found) < 1.5 * steps.BATCH_BYTES
