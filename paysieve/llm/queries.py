"""The operators of this package applied to the tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.llm.best_fit import pack_whole
from paysieve.llm.licenses import find_licenses, known_licenses
from paysieve.llm.main_text import extract_main_text
from paysieve.llm.nearest_vectors import nearest_vectors
from paysieve.llm.packing import pack
from paysieve.llm.piece_sampling import decode, encode_sampled
from paysieve.llm.quality import quality_scores
from paysieve.llm.repeated_text import remove_repeats
from paysieve.llm.similar_text import similar_groups
from paysieve.llm.similar_vectors import similar_vectors
from paysieve.llm.toxicity import toxicity_scores
from paysieve.llm.whitening import whiten


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, to drop junk before training."""
    return quality_scores(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, to drop abuse before training."""
    return toxicity_scores(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages that an earlier one has, as a digest."""
    kept = remove_repeats(_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return similar_groups(_table(spark, data_dir, "documents"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every document's tokens in training sequences."""
    return pack(_table(spark, data_dir, "documents"))


def sampled_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """A sampled segmentation of every document, as a digest, and whether it decodes to the same text."""
    decoded = decode(encode_sampled(_table(spark, data_dir, "documents"), F.col("doc_id")))
    same = F.col("decoded").eqNullSafe(F.col("text")).alias("lossless")
    return decoded.select("doc_id", F.size("pieces").alias("n_pieces"), F.xxhash64("pieces").alias("pieces_hash"), same)


def vector_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    return nearest_vectors(_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0, 20)


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of embeddings and the one that is kept of each."""
    return similar_vectors(_table(spark, data_dir, "embeddings"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article of every web page and its length."""
    return extract_main_text(_table(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents and lines of documents that are a known licence."""
    return find_licenses(_table(spark, data_dir, "documents"), known_licenses(spark))


def whole_document_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every document in as few training sequences as possible."""
    return pack_whole(_table(spark, data_dir, "documents"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The leading whitened components of every embedding, one row for each."""
    one = F.posexplode(F.arrays_zip("whitened", "explained")).alias("at", "one")
    rows = whiten(_table(spark, data_dir, "embeddings")).select("*", one)
    return rows.select("vec_id", (F.col("at") + 1).alias("component"), "n", F.col("deviation").cast("long").alias("deviation"), "one.*", "identity_error")
