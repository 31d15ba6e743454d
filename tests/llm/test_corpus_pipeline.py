"""The corpus pipeline stage by stage: what each one drops or changes, and that every kept token is packed."""

import os

import pytest
from pyspark.sql import functions as F

from corpus_pipeline import STAGES, run
from paysieve.llm.quality import quality_scores
from paysieve.llm.similar_text import similar_groups
from paysieve.llm.toxicity import toxicity_scores


@pytest.fixture(scope="module")
def folder(spark, small_dir, tmp_path_factory):
    """The small tables with some invented documents: a copy, one without text, one with very long white space, none with labels."""
    docs = spark.read.parquet(os.path.join(small_dir, "documents.parquet"))
    longest = docs.orderBy(F.desc(F.length("text"))).first()
    rows = [(900_001, longest.text), (900_002, None), (900_003, ""), (900_004, "one" + " " * 1_000_000 + "two")]
    more = spark.createDataFrame(rows, "doc_id long, text string")
    data = tmp_path_factory.mktemp("corpus")
    docs.unionByName(more, allowMissingColumns=True).write.parquet(f"{data}/documents.parquet")
    spark.read.parquet(os.path.join(small_dir, "labels.parquet")).write.parquet(f"{data}/labels.parquet")
    return str(data)


def test_stages_keep_what_they_should(spark, folder, tmp_path):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    for name, stage in STAGES:
        given = {r.doc_id: r.text for r in docs.collect()}
        stage(spark, docs, folder).write.parquet(f"{tmp_path}/{name}")
        kept = spark.read.parquet(f"{tmp_path}/{name}")
        if name == "packing":
            first = kept.groupBy("doc_id").agg(F.sum("length").alias("n"), F.max("doc_tokens").alias("tokens")).collect()
            assert {r.doc_id for r in first} == set(given) and all(r.n == r.tokens for r in first)
            break
        assert kept.columns == docs.columns
        found = {r.doc_id: r.text for r in kept.collect()}
        assert found and set(found) <= set(given)
        if name == "repeated_passages":
            assert set(found) == set(given)
            assert all((found[i] or "").split() == (given[i] or "").split() or len((found[i] or "").split()) < len(given[i].split()) for i in given)
        else:
            assert all(found[i] == given[i] for i in found)
            expected = {
                "quality": lambda: quality_scores(docs, labels).where("predicted = 1").select("doc_id"),
                "toxicity": lambda: toxicity_scores(docs, labels).where("predicted = 0").select("doc_id"),
                "near_duplicates": lambda: similar_groups(docs).select(F.col("component_id").alias("doc_id")).distinct(),
            }[name]()
            assert set(found) == {r.doc_id for r in expected.collect()}
        docs = kept
    assert [name for name, _ in STAGES] == ["quality", "toxicity", "near_duplicates", "repeated_passages", "packing"]


def test_whole_run(spark, folder):
    packed = run(spark, folder)
    assert packed.count() > 0 and packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 2048").isEmpty()
