"""Command-line entry: write the three reports for an input and an output folder.

    python -m roadwatch INPUT OUTPUT [--on-error fail|quarantine] [--tables]
    spark-submit --py-files roadwatch.zip roadwatch/__main__.py INPUT OUTPUT ...

INPUT is delimited report text (a file, folder or glob), or with --tables a
folder holding the report_lines and report_files tables.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from roadwatch.plans import jobs


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="roadwatch", description=__doc__.splitlines()[0])
    parser.add_argument("input")
    parser.add_argument("output")
    parser.add_argument("--on-error", choices=jobs.ON_ERROR_MODES, default="fail")
    parser.add_argument("--tables", action="store_true", help="INPUT is a folder of landed-line tables")
    parser.add_argument("--min-avg-mph", type=float, default=None, help="keep only faster covering passes")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("roadwatch-reports").getOrCreate()
    if args.tables:
        out = jobs.traffic_reports_job(spark, args.input, args.output, args.on_error, args.min_avg_mph)
    else:
        out = jobs.traffic_reports_from_text(spark, args.input, args.output, args.on_error, args.min_avg_mph)
    for row in out.groupBy("report").count().collect():
        print(f"{row['report']}: {row['count']} rows")


if __name__ == "__main__":
    main()
