"""Readers for the tables the reports run on.

A *table folder* holds one Parquet dataset per table, named
``<table>.parquet``:

* ``position_reports`` - the typed report feed, one row per delivered report.
* ``report_files``     - one row per landed delimited report file.
* ``report_lines``     - one row per line of those files, as read.
* ``events``           - a generic keyed event table (user events).

Readers only declare scans; column pruning and filter pushdown into Parquet
are left to Catalyst.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, table: str) -> str:
    return f"{folder.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, table))


def position_reports(spark: SparkSession, folder: str) -> DataFrame:
    """The typed report feed: seq, the eight report fields, arrived_at."""
    return read_table(spark, folder, "position_reports")


def report_files(spark: SparkSession, folder: str) -> DataFrame:
    """Landed files: file_id, collector, file_name, landed_at."""
    return read_table(spark, folder, "report_files")


def report_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of landed files: line_id, file_id, line_no, line."""
    return read_table(spark, folder, "report_lines")


def events(spark: SparkSession, folder: str) -> DataFrame:
    """Generic events: event_id, ts, user_id, event_type, value, props."""
    return read_table(spark, folder, "events")
