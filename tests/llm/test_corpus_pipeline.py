"""All stages of the corpus pipeline on small made-up tables with nulls, repeated rows and no rows."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from tickstream.session import work_dir

DOCS = "doc_id long, text string, lang string, source string, n_chars int"


@pytest.mark.parametrize("empty", [False, True])
def test_every_stage_takes_effect(spark, empty):
    rng = random.Random(8)
    vocabulary = [f"word{i}" for i in range(400)]

    def text(n):
        return " ".join(rng.choice(vocabulary) for _ in range(n))

    passage, base = text(30), text(60)
    clean = [(i, text(50), "en", None, 1) for i in range(60)]
    toxic = [(i, f"{text(20)} vilest {text(20)}", "en", "a", 1) for i in range(100, 140)]
    copies = [(200, base, "en", "a", 1), (201, base, "fr", "b", 2), (202, base + " more", "en", "a", 1)]
    odd = [(300, None, None, None, None), (301, "", "en", "a", 1), (302, f"{text(9)} {passage}", "en", "a", 1), (None, text(12), "en", "a", 1)]
    rows = [] if empty else clean + toxic + copies + odd + clean[:3] + odd
    folder = work_dir(spark, "pipeline_test")
    spark.createDataFrame(rows, DOCS).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, 1, int(i >= 100)) for i, *_ in clean + toxic] + [(None, None, None)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, passage), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    found = corpus_pipeline.run(spark, folder).collect()
    kept = [r.doc_id for r in found]
    texts = {i: {t or "" for k, t, *_ in rows if k == i} for i, *_ in rows}
    assert len(kept) == len(set(kept)) and all(bytes(r.decoded).decode() in texts[r.doc_id] for r in found)
    if not empty:
        assert {i for i, *_ in clean} | {None} <= set(kept) and not set(kept) & {302, *range(100, 140)}
        assert len(set(kept) & {200, 201, 202}) == 1 and len(set(kept) & {300, 301}) == 1
