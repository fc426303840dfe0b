"""The cleaning pipeline over the smallest tables: columns, order and effect of its stages."""

from __future__ import annotations

import os

import corpus_pipeline
from shoplake.llm.common import read_parquet_table, stored


def test_each_stage_keeps_columns_and_only_drops_rows(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = read_parquet_table(spark, root, "documents")
    columns, toxic = docs.columns, read_parquet_table(spark, root, "labels").where("toxic = 1").select("doc_id")
    ids = {r["doc_id"] for r in docs.select("doc_id").collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, root), "stage")
        left = {r["doc_id"] for r in docs.select("doc_id").collect()}
        assert docs.columns == columns and left <= ids and docs.count() == len(left), name
        if name == "line dedup":
            assert left == ids
        ids = left
    assert len(ids) > 100
    tokens = corpus_pipeline.STAGES[-1][1](spark, docs, root)
    assert {r["doc_id"] for r in tokens.select("doc_id").collect()} == ids
    assert docs.join(toxic, "doc_id").count() < toxic.count()


def test_reworded_benchmark_item_is_dropped(spark, tmp_path):
    # Invented words; document 1 keeps the item's order and answer, but none of its 12 rarest words.
    item = [f"rare{i}" if i % 2 and i < 24 else f"word{i}" for i in range(30)]
    rare = {w for w in item if w.startswith("rare")}
    docs = [(1, " ".join("other" if w in rare else w for w in item)), (2, " ".join(sorted(rare, reverse=True)))]
    docs += [(i, f"word{i} apart") for i in range(3, 30)]
    text = " ".join(item[:28]) + ". " + " ".join(item[28:])
    spark.createDataFrame([(0, text)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    left = corpus_pipeline.drop_benchmark_leaks(spark, spark.createDataFrame(docs, "doc_id long, text string"), str(tmp_path))
    assert {r["doc_id"] for r in left.collect()} == set(range(2, 30))
