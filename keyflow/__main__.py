"""Run one job over a folder of tables and write its result.

    python -m keyflow plans.words.running_word_count --tables /data/tables --out /data/out/words
    python -m keyflow plans.sensors.decode_sensor_records --tables T --out O --quarantine Q

The job is named by its module path under ``keyflow`` and function name. With ``--quarantine``,
rows whose ``valid`` column is false go there and the rest to ``--out``; rows with a null
``valid`` (null payloads, which are deletes rather than errors) stay in the output.
``--order`` writes the output range-partitioned and sorted by the given columns;
``--partition-by`` writes one folder per value, such as one per destination topic.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from keyflow.sources import sinks


def resolve(name: str):
    module, _, func = name.rpartition(".")
    return getattr(importlib.import_module(f"keyflow.{module}"), func)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m keyflow", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="module path and function, e.g. plans.words.running_word_count")
    parser.add_argument("--tables", required=True, help="folder holding the input tables")
    parser.add_argument("--out", required=True, help="output folder")
    parser.add_argument("--quarantine", help="folder for rows whose valid flag is false")
    parser.add_argument("--order", help="comma-separated columns to order the output by")
    parser.add_argument("--partition-by", help="column to write one folder per value of")
    parser.add_argument("--mode", default="errorifexists", help="save mode for the outputs")
    parser.add_argument("--ui", action="store_true", help="serve Spark's web UI while the job runs")
    args = parser.parse_args(argv)

    builder = SparkSession.builder.appName(f"keyflow {args.job}")
    spark = builder.config("spark.ui.enabled", str(args.ui).lower()).getOrCreate()
    df = resolve(args.job)(spark, args.tables)
    if args.quarantine:
        if "valid" not in df.columns:
            parser.error(f"{args.job} has no valid column to quarantine by")
        df.where(F.col("valid") == F.lit(False)).write.mode(args.mode).parquet(args.quarantine)
        df = df.where(F.col("valid").isNull() | F.col("valid"))
    if args.order:
        sinks.write_in_order(df, args.out, args.order.split(","), mode=args.mode)
    elif args.partition_by:
        sinks.write_by_destination(df, args.out, args.partition_by, mode=args.mode)
    else:
        df.write.mode(args.mode).parquet(args.out)


if __name__ == "__main__":
    main()
