"""Delivery guarantees on shared storage: idempotent batch output, commits and snapshots.

Three mechanisms, all plain Spark writes:

* **Streaming file sinks** (``writeStream.format("parquet")`` with a checkpoint) are exactly-once:
  the sink logs each committed batch in ``_spark_metadata`` and ``spark.read`` of the folder
  reads committed files only, so a failed attempt's files stay invisible and a restart redoes
  the batch.
* **Batch folders with a commit table** serve ``foreachBatch`` outputs such as changelogs and
  per-batch counts. Batch ``b`` is written to ``<out>/<part>/batch_id=b`` in overwrite mode, so a
  retried batch replaces its own partial output, and then ``b`` is appended to ``<out>/_commits``.
  Readers join the data with the commit table, so they see whole batches only.
* **Snapshots** publish a dataset all or nothing: it is written to a new folder, and only when that
  write finished is a row naming it appended to ``<root>/_commits``. Readers take the latest
  committed snapshot; a failed run leaves the previous one visible.

State and checkpoints live under the cluster's shared ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COMMITS = "_commits"
#: Batches after which a kept table is written whole again, so that a batch reads few folders.
WHOLE_EVERY = 50


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job output, from ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/keyflow/{job}/{uuid.uuid4().hex}"


def _exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).limit(0).collect()
        return True
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return False
        raise


def commit(spark: SparkSession, out: str, batch_id: int) -> None:
    """Record that batch ``batch_id`` of ``out`` is complete, in its own commit folder."""
    row = [(time.time_ns(),)]
    spark.createDataFrame(row, "committed_ns long").write.mode("overwrite").parquet(
        f"{out}/{COMMITS}/batch_id={int(batch_id)}"
    )


def committed(spark: SparkSession, out: str) -> DataFrame:
    """Committed batch ids of ``out``."""
    if not _exists(spark, f"{out}/{COMMITS}"):
        return spark.createDataFrame([], "batch_id long")
    ids = spark.read.parquet(f"{out}/{COMMITS}").select(F.col("batch_id").cast("long").alias("batch_id"))
    return ids.distinct()


def is_committed(spark: SparkSession, out: str, batch_id: int) -> bool:
    """Whether batch ``batch_id`` was committed; reads only that batch's commit folder."""
    return _exists(spark, f"{out}/{COMMITS}/batch_id={int(batch_id)}")


def write_batch(parts: dict[str, DataFrame], out: str, batch_id: int) -> None:
    """Write the parts of one batch and commit them together; a committed batch is skipped.

    A retry of an uncommitted batch overwrites whatever an earlier attempt left, so no row is
    doubled; the commit row is appended only after every part is written.
    """
    spark = next(iter(parts.values())).sparkSession
    if is_committed(spark, out, batch_id):
        return
    for name, df in parts.items():
        df.write.mode("overwrite").parquet(f"{out}/{name}/batch_id={int(batch_id)}")
    commit(spark, out, batch_id)


def read_batches(spark: SparkSession, out: str, name: str, schema: str) -> DataFrame:
    """Rows of part ``name`` from committed batches only, with their ``batch_id``."""
    path = f"{out}/{name}"
    if not _exists(spark, path):
        return spark.createDataFrame([], f"{schema}, batch_id long")
    data = spark.read.parquet(path).withColumn("batch_id", F.col("batch_id").cast("long"))
    return data.join(committed(spark, out), "batch_id", "left_semi")


# Tables that a job keeps beside its output. Batches follow each other without gaps, and each runs
# only after the one before it was committed, so the folders to read are known without a look-up.

def _read_folders(spark: SparkSession, out: str, name: str, schema: str, batches: range) -> DataFrame:
    if not batches:
        return spark.createDataFrame([], f"{schema}, batch_id long")
    root = f"{out}/{name}"
    read = spark.read.schema(schema).option("basePath", root).parquet(*[f"{root}/batch_id={b}" for b in batches])
    return read.withColumn("batch_id", F.col("batch_id").cast("long"))


def read_previous(spark: SparkSession, out: str, name: str, schema: str, batch_id: int) -> DataFrame:
    """Part ``name`` as the batch before ``batch_id`` wrote it; empty before the first batch."""
    return _read_folders(spark, out, name, schema, range(max(batch_id - 1, 0), batch_id)).drop("batch_id")


def kept_rows(spark: SparkSession, out: str, name: str, schema: str, batch_id: int) -> DataFrame:
    """Rows of a kept table before ``batch_id``: those of its last whole version and all changes since."""
    whole = max(batch_id - 1, 0) // WHOLE_EVERY * WHOLE_EVERY
    return _read_folders(spark, out, name, schema, range(whole, batch_id))


def table_rows(changed: DataFrame, kept: DataFrame, keys: list[str], batch_id: int) -> DataFrame:
    """What batch ``batch_id`` writes of a kept table: changed rows, and every so often all others, too."""
    if batch_id % WHOLE_EVERY:
        return changed
    return changed.unionByName(kept.join(changed, keys, "left_anti").select(*changed.columns))


def current_table(spark: SparkSession, out: str, name: str, schema: str) -> DataFrame:
    """Rows of a kept table after the last committed batch, with their ``batch_id``; several per key."""
    last = last_committed(spark, out)
    return kept_rows(spark, out, name, schema, 0 if last is None else last + 1)


def publish_snapshot(df: DataFrame, root: str) -> str:
    """Write ``df`` as a new snapshot of ``root`` and commit it; returns its folder."""
    spark = df.sparkSession
    sid = f"{time.time_ns()}-{uuid.uuid4().hex}"
    path = f"{root}/snapshots/{sid}"
    df.write.parquet(path)
    spark.createDataFrame([(sid, path, time.time_ns())], "snapshot string, path string, committed_ns long").write.mode(
        "append"
    ).parquet(f"{root}/{COMMITS}")
    return path


def read_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """The latest committed snapshot of ``root``."""
    commits = spark.read.parquet(f"{root}/{COMMITS}")
    latest = commits.orderBy(F.col("committed_ns").desc()).select("path").first()
    return spark.read.parquet(latest["path"])


def last_committed(spark: SparkSession, out: str) -> int | None:
    """The highest committed batch id of ``out``, or None before the first commit."""
    return committed(spark, out).agg(F.max("batch_id")).first()[0]
