from __future__ import annotations

import os

import corpus_pipeline
from martsmith.llm import queries
from tests.llm.conftest import prose


def test_stages_on_given_tables(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    mixed = corpus_pipeline.run(spark, folder)
    assert mixed.columns == [*docs.columns, "mix_slot", "mix_offset", "mix_complete"]
    kept = {r.doc_id for r in mixed.select("doc_id").collect()}
    assert 0.5 * docs.count() < len(kept) == mixed.count() < docs.count()


def test_every_stage_takes_odd_rows(spark, scratch, docs, no_docs, null_docs):
    docs.limit(0).selectExpr("doc_id", "pii as quality").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([("1", None), (None, "a b c")], "item_id string, text string").write.parquet(
        f"{scratch}/benchmark.parquet")
    docs.write.parquet(f"{scratch}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES:
        for n, table in enumerate((docs, no_docs, null_docs)):
            out = stage(spark, table, scratch)
            assert set(table.columns) <= set(out.columns), (name, n)
            out.collect()


def test_rows_count_even_if_ids_repeat_or_are_missing(spark, scratch):
    spark.createDataFrame([("1", prose(1, 20))], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    texts = [(7, prose(2, 90))] * 5 + [(None, prose(3, 90))] * 4 + [(None, prose(2, 90)), (3, prose(4, 90)), (3, prose(5, 90))]
    table = spark.createDataFrame(texts, "doc_id long, text string").repartition(3)
    kept = queries.keep_one_of_each_group(spark, table, scratch).collect()
    assert sorted(map(tuple, kept), key=str) == sorted(set(texts) - {(None, prose(2, 90))}, key=str)
    leaks = [(None, prose(1, 20)), (3, "so " + prose(1, 20)), (3, prose(5, 90)), (None, prose(6, 90))]
    table = spark.createDataFrame(leaks, "doc_id long, text string")
    assert sorted(map(tuple, queries.drop_contaminated(spark, table, scratch).collect()), key=str) == sorted(leaks[2:], key=str)
