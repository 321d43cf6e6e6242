"""Readers for plain files: whole files, their lines, keyed lines and JSON array loads.

Every reader takes a path (a folder or glob) on shared storage. A file is read whole, once, by
``text`` with ``wholetext``; lines are cut by the same rule everywhere (``\\n``, ``\\r\\n`` or a
lone ``\\r``), so a file source, a console-typed line file and a JSON array load agree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.functions.codecs import utf8_bytes


def read_whole_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per file: ``path`` and ``body``."""
    raw = spark.read.text(path, wholetext=True)
    return raw.select(F.col("_metadata.file_path").alias("path"), F.col("value").alias("body"))


def read_file_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of the files under ``path``: ``path``, ``line_no`` and ``line``."""
    from keyflow.plans.files import file_lines

    return file_lines(read_whole_files(spark, path))


def read_text_lines(spark: SparkSession, path: str, topic: str) -> DataFrame:
    """Lines of text files as null-keyed records of ``topic``, in the topic envelope."""
    lines = read_file_lines(spark, path)
    return lines.select(
        F.lit(None).cast("binary").alias("key"),
        utf8_bytes("line").alias("value"),
        F.lit(topic).alias("topic"),
        "path", "line_no",
    )


def read_keyed_lines(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """``key<sep>value`` lines of files as keyed records; lines without a separator are invalid."""
    from keyflow.plans.meters import split_keyed_lines

    return split_keyed_lines(read_file_lines(spark, path), "line", sep)


def read_json_arrays(spark: SparkSession, path: str, fields: dict[str, str]) -> tuple[DataFrame, DataFrame]:
    """Elements of JSON array files that decode whole, and the rejected files."""
    from keyflow.plans.files import load_array_files

    return load_array_files(read_whole_files(spark, path), fields)
