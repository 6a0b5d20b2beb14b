"""Commands for schedulers: ``python -m herdlake scale|cluster|assign ...``, or the same through spark-submit."""

from __future__ import annotations

import argparse
import datetime as dt

from pyspark.sql import SparkSession

from herdlake.plans.ml import assign_new_readings, run_kmeans_job, run_scale_job
from herdlake.session import configure
from herdlake.sources.landing import write_ndjson


def parser() -> argparse.ArgumentParser:
    commands = argparse.ArgumentParser(prog="herdlake", description="Scale and cluster readings. Outputs must not exist yet.")
    add = commands.add_subparsers(dest="command", required=True).add_parser
    scale = add("scale", help="fill and standardise the metrics of readings")
    scale.add_argument("input", help="readings table (Parquet)")
    scale.add_argument("output", help="where the scaled rows go (NDJSON)")
    scale.add_argument("scaler", help="where the scaler statistics go")
    scale.add_argument("--before", type=dt.date.fromisoformat, help="use only readings before this UTC day")
    cluster = add("cluster", help="choose the number of clusters and fit k-means")
    cluster.add_argument("data", help="scaled rows (NDJSON)")
    cluster.add_argument("model", help="where the model goes")
    cluster.add_argument("clusters", help="where each row's cluster goes (NDJSON)")
    assign = add("assign", help="assign new readings with a stored scaler and model")
    assign.add_argument("input", help="readings table (Parquet)")
    assign.add_argument("scaler")
    assign.add_argument("model")
    assign.add_argument("output", help="where the assignments go (NDJSON)")
    return commands


def main(arguments: list[str] | None = None) -> None:
    args = parser().parse_args(arguments)
    spark = configure(SparkSession.builder.appName(f"herdlake {args.command}").getOrCreate())
    if args.command == "scale":
        run_scale_job(spark, args.input, args.output, args.scaler, before=args.before)
    elif args.command == "cluster":
        run_kmeans_job(spark, args.data, args.model, args.clusters)
    else:
        write_ndjson(assign_new_readings(spark, spark.read.parquet(args.input), args.scaler, args.model), args.output)


if __name__ == "__main__":
    main()
