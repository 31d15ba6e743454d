"""Where jobs keep stored tables and checkpoints.

Jobs that must cut lineage or persist intermediate tables write under the
folder the cluster names in ``spark.checkpoint.dir``: a shared file system
every executor can reach, so a lost executor never loses a stored stage.
When the setting is missing, a local session gets a fresh scratch folder; on
a cluster that is an error.
"""

from __future__ import annotations

import logging
import tempfile
import uuid

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve import __version__

log = logging.getLogger(__name__)


def shared_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session (created locally if unset)."""
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="paysieve-")
        log.warning("spark.checkpoint.dir is not set; using local folder %s (local sessions only)", root)
        sc.setCheckpointDir(root)
    elif sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the shared root."""
    return f"{shared_root(spark)}/paysieve/{job}/{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage."""
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


def save_table(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Create or replace a stored Parquet table and return it read back."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def _input_state(spark: SparkSession, source: str) -> str:
    """A mark that changes when any file under ``source`` is added, removed or rewritten."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(source)
    # Only the listing is read, not the files.
    one = F.xxhash64("path", "length", "modificationTime").cast("decimal(20,0)")
    found = files.select(one.alias("one")).agg(F.count("*").alias("n"), F.coalesce(F.sum("one"), F.lit(0)).alias("sum")).first()
    return f"{found['n']}_{found['sum']}"


def stored_once(spark: SparkSession, name: str, source: str, build: Callable[[], DataFrame]) -> str:
    """The folder with the result of ``build`` over the files of ``source``.

    It is built only if no complete copy exists for their present state, so
    reports over the same input share one.  A copy is never changed or removed;
    those of earlier inputs may go when nobody reads them any more.
    """
    folder = f"{shared_root(spark)}/paysieve/stored/{name}/{__version__}/{_input_state(spark, source)}"
    complete = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/*/_SUCCESS")
    found = complete.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(complete)
    if found:
        return found[0].getPath().getParent().toString()
    path = f"{folder}/{uuid.uuid4().hex}"
    build().write.parquet(path)
    return path


def publish_folder(spark: SparkSession, path: str, name: str, columns: tuple[str, ...] = ("*",), rows: str = "true") -> DataFrame:
    """Make the table stored at ``path``, or a part of it, readable in SQL as ``name``."""
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT {', '.join(columns)} FROM parquet.`{path}` WHERE {rows}")
    return spark.read.parquet(path).where(rows).select(*columns)


def publish(df: DataFrame, name: str) -> DataFrame:
    """Store ``df`` and make it readable in SQL as ``name``; returns the stored table.

    Every call writes a new folder and then points the view to it, so a rerun
    replaces the result without disturbing those who still read the old one.
    """
    path = run_folder(df.sparkSession, name)
    save_table(df, path)
    return publish_folder(df.sparkSession, path, name)
