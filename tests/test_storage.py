"""Stored payments are shared by reports and follow their input."""

from pyspark.sql import functions as F

from paysieve.operators import staging
from paysieve.plans import jobs
from paysieve.schemas import RAW_COLUMNS, STAGED_COLUMNS
from paysieve.sources.tables import read_raw_payments
from paysieve.storage import publish_folder


def test_payments_are_stored_once_for_each_input(spark, small_dir, tmp_path):
    def folders(df):
        return {f.rsplit("/", 1)[0] for f in df.inputFiles()}

    raw = read_raw_payments(spark, small_dir)
    raw.limit(100).write.parquet(f"{tmp_path}/raw_payments.parquet")
    first = folders(jobs.payments(spark, str(tmp_path)))
    jobs.stage_payments(spark, small_dir)
    published = spark.table("stg_transactions").inputFiles()
    jobs.kpi_cards(spark, str(tmp_path)).collect()
    assert folders(jobs.payments(spark, str(tmp_path))) == first
    # A report over another folder leaves published names alone.
    assert spark.table("stg_transactions").inputFiles() == published
    raw.limit(7).write.mode("append").parquet(f"{tmp_path}/raw_payments.parquet")
    assert jobs.payments(spark, str(tmp_path)).count() == 107
    assert folders(jobs.payments(spark, str(tmp_path))).isdisjoint(first)
    assert jobs.payments(spark, small_dir).agg(F.count("*")).first()[0] == raw.count()


def test_parts_of_one_stored_table_are_published(spark, tmp_path):
    path = str(tmp_path / "checked")
    spark.createDataFrame([(1, ""), (2, "no_sender"), (3, "")], "id long, reasons string").write.parquet(path)
    found = publish_folder(spark, path, "valid_part", ("id",), "reasons = ''")
    assert sorted(tuple(r) for r in found.collect()) == [(1,), (3,)]
    assert sorted(tuple(r) for r in spark.table("valid_part").collect()) == [(1,), (3,)]


def test_each_payment_is_either_clean_or_quarantined(spark, small_dir):
    raw = read_raw_payments(spark, small_dir)
    checked = staging.checked(raw)
    landed = [*RAW_COLUMNS, "source_file"]
    valid, failed = checked.where("reasons = ''"), checked.where("reasons != ''")
    assert valid.where(" or ".join(f"{c} is not null" for c in landed)).isEmpty()
    assert failed.where(" or ".join(f"{c} is not null" for c in STAGED_COLUMNS)).isEmpty()
    quarantined = jobs.quarantine_invalid_payments(spark, small_dir)
    assert quarantined.count() == failed.count() > 0
    assert spark.table("clean_payments").count() + quarantined.count() == raw.count()
