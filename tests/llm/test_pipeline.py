"""The corpus pipeline on rows made up for the tests."""

from pyspark.sql import functions as F

import corpus_pipeline
from ridelens.llm import mixing
from ridelens.llm.storage import stored


def test_stages_keep_clean_documents(spark, tables_dir):
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").where("doc_id < 60")
    item = spark.read.parquet(f"{tables_dir}/benchmark.parquet").first().text
    copy = docs.orderBy("doc_id").first()
    more = [(1000, copy.text, "en", "s", 1), (1001, item, "en", "s", 1), (1002, "12 34", None, None, None), (1003, None, None, None, None)]
    docs, kept = docs.unionByName(spark.createDataFrame(more, docs.schema)), []
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:4]:
        docs = stored(stage(spark, docs, tables_dir), "stage")
        assert docs.columns == columns, name
        kept.append({r.doc_id for r in docs.select("doc_id").collect()})
    assert {1002, 1003}.isdisjoint(kept[0]) and {1000, 1001} <= kept[0]
    assert 1000 not in kept[1] and copy.doc_id in kept[1]
    assert 1001 in kept[1] and 1001 not in kept[2]
    assert kept[3] <= kept[2] and len(kept[2]) > 40
    tokens = corpus_pipeline.STAGES[4][1](spark, docs, tables_dir)
    assert tokens.count() == docs.count()


def test_null_and_repeated_ids_lose_no_text(spark, tables_dir):
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").where("doc_id < 60")
    first, *others = docs.orderBy("doc_id").limit(4).collect()
    names = docs.columns
    # Made up for the test: given texts, turned round so that they are no near-duplicates, under missing and repeated ids.
    more = [tuple((r.asDict() | {"doc_id": i, "text": " ".join(reversed(r.text.split()))})[n] for n in names) for r, i in zip(others, (None, None, first.doc_id), strict=True)]
    docs = stored(docs.unionByName(spark.createDataFrame(more, docs.schema)), "stage")
    texts = {r[names.index("text")] for r in more} | {first.text}
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = stored(stage(spark, docs, tables_dir), "stage")
        assert texts <= {r.text for r in docs.select("text").collect()}, name
    twice = stored(docs.unionByName(docs), "stage")
    mixed = corpus_pipeline.source_mixing(spark, twice, tables_dir)
    drawn = mixing.mix_sources(corpus_pipeline._by_key(corpus_pipeline._keyed(twice)))
    assert mixed.count() == drawn.agg(F.sum("copies")).first()[0] > docs.count()


def test_further_columns_are_kept_whatever_their_names(spark, tables_dir):
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").where("doc_id < 30").withColumns(
        {name: F.concat(F.lit(name), "doc_id") for name in ("copy", "row_key", "row", "size", "accepted", "component_id")})
    for name, stage in corpus_pipeline.STAGES[:4]:
        kept = stored(stage(spark, docs, tables_dir), "stage")
        assert kept.columns == docs.columns and not kept.isEmpty() and kept.exceptAll(kept.join(docs, docs.columns, "left_semi")).isEmpty(), name


def test_few_decisions_do_not_move_texts(spark, tables_dir):
    """Decisions meet the texts where these are, even if the session's own broadcasts are off."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").where("doc_id < 30")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for name, stage in corpus_pipeline.STAGES[:4]:
            plan = stage(spark, docs, tables_dir)._jdf.queryExecution().sparkPlan().toString()
            assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan, name
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_no_documents(spark, tables_dir):
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, tables_dir), "stage")
        assert docs.count() == 0
