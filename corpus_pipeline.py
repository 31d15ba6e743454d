"""From raw documents to packed training sequences, one stored stage after another.

Each stage reads what the one before it wrote, so a failed run can be looked
at, and a lost executor never repeats more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.llm.packing import pack
from paysieve.llm.quality import quality_scores
from paysieve.llm.repeated_text import remove_repeats
from paysieve.llm.similar_text import one_of_each_group
from paysieve.llm.toxicity import toxicity_scores
from paysieve.storage import run_folder, save_table


def _labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/labels.parquet")


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality model takes for junk."""
    return quality_scores(docs, _labels(spark, data_dir), tuple(docs.columns)).where("predicted = 1").select("row.*")


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the toxicity model rejects."""
    return toxicity_scores(docs, _labels(spark, data_dir), tuple(docs.columns)).where("predicted = 0").select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of each group of similar ones."""
    return one_of_each_group(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages that an earlier document has; untouched texts keep their white space."""
    cut = remove_repeats(docs, tuple(docs.columns))
    text = F.when(F.col("n_removed") > 0, F.col("kept")).otherwise(F.col("row.text"))
    row = cut.select("row.*", text.alias("_text"))
    new = {"text": F.col("_text"), "n_chars": F.length("_text").cast("long")}
    return row.select(*(new.get(c, F.col(c)).alias(c) for c in docs.columns))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place the tokens of what is left in training sequences."""
    return pack(docs)


STAGES = [
    ("quality", keep_good),
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeats),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of ``data_dir``; each result is stored in the shared folder."""
    docs, folder = spark.read.parquet(f"{data_dir}/documents.parquet"), run_folder(spark, "corpus")
    for name, stage in STAGES:
        docs = save_table(stage(spark, docs, data_dir), f"{folder}/{name}")
    return docs
