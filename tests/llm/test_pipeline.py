"""The pipeline's stages on small tables with odd rows."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from tests.llm.samples import documents, words


def test_stages_keep_the_columns_and_take_effect(spark, tmp_path):
    rng = random.Random(9)
    line = words(rng, 12)
    texts = [words(rng, 60) + "\n" + line + f"\nlast line number {i}" for i in range(120)] + [None, "", words(rng, 80)]
    texts += [texts[-1] + " more"]
    folder = str(tmp_path)
    docs = documents(spark, texts, sources=("a", "b", None)).drop("id", "kept", "n")
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, 0), (2, 0)], "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    rows = {}
    for name, stage in corpus_pipeline.STAGES:
        out = f"{folder}/{name}"
        stage(spark, docs, folder).write.parquet(out)
        if name != "packing":
            assert spark.read.parquet(out).schema.simpleString() == docs.schema.simpleString()
        docs = spark.read.parquet(out)
        rows[name] = docs.collect()
    assert len(rows["toxicity"]) == len(texts)
    assert sum(line in (r["text"] or "") for r in rows["line_dedup"]) == 1
    assert {r["doc_id"] for r in rows["line_dedup"]} - {r["doc_id"] for r in rows["near_duplicates"]} == {len(texts)}
    assert {r["doc_id"] for r in rows["packing"]} == {r["doc_id"] for r in rows["source_mixing"]}
    assert corpus_pipeline.run(spark, folder).count() == len(rows["packing"])


@pytest.mark.parametrize("labels", [[], [(1, 1), (2, 1)], [(98, 0), (99, 1)], [(1, 1), (2, 1), (3, 0)]])
def test_labels_that_teach_nothing_drop_nothing(spark, tmp_path, labels):
    rng = random.Random(10)
    docs = documents(spark, [words(rng, 40) for _ in range(20)] + [None, ""])
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.remove_toxic(spark, docs, str(tmp_path)).count() == 22
