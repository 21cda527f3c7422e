"""Parsing and validating raw delimited report lines.

A report line holds eight integers - time_s, vid, speed, xway, lane, dir, seg,
pos - separated by commas or semicolons.  The rules:

* one trailing carriage return is dropped;
* a delimiter is ``,`` or ``;`` with any ASCII whitespace right after it;
* empty fields at the end of the line are dropped;
* exactly eight fields must remain, else the line is an ``Invalid record``;
* each field is an optional sign and one or more decimal digits of any script
  that fits 32 bits (64 bits for pos), else the line is an ``Invalid field``.

Parsing is one projection of built-in expressions over the lines, so it runs
inside generated code on every executor; there is no Python per line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadwatch.functions.columns import (
    INVALID_FIELD,
    INVALID_RECORD,
    canonical_line,
    parsed_values,
    reject_reason,
    split_fields,
)
from roadwatch.schema import REPORT_FIELDS

__all__ = [
    "INVALID_FIELD",
    "INVALID_RECORD",
    "InvalidReportLine",
    "parse_lines",
    "select_where",
    "valid_reports",
    "rejected_lines",
    "attach_files",
    "require_valid",
    "normalized_lines",
]


class InvalidReportLine(ValueError):
    """A report line failed validation; the message starts with the reason."""


def parse_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Every line with its eight parsed values and a ``reason`` column.

    ``reason`` is null for a valid line and 'Invalid record' or 'Invalid
    field' otherwise; values of an invalid line are null.  All input columns
    are kept.
    """
    with_fields = lines.withColumn("_fields", split_fields(F.col(line_col)))
    values = parsed_values(F.col("_fields"))
    reason = reject_reason(F.col("_fields"), values)
    parsed = with_fields.select(
        *lines.columns, *values, reason.alias("reason")
    ).drop("_fields")
    valid = F.col("reason").isNull()
    return parsed.select(
        *lines.columns,
        *[F.when(valid, F.col(name)).alias(name) for name in REPORT_FIELDS],
        "reason",
    )


def select_where(parsed: DataFrame, condition: Column, cols: list) -> DataFrame:
    """Rows of ``parsed`` meeting ``condition``, projected to ``cols``.

    Written as a generator (each row yields a one-element or empty array)
    rather than a filter: Catalyst pushes a filter on ``reason`` below the
    parse by substituting the parse expressions into it, which evaluates the
    split and every field parse many times per line.  A generator is a
    boundary predicates do not cross, so each line is parsed once.
    """
    return parsed.select(F.inline(F.when(condition, F.array(F.struct(*cols)))))


def valid_reports(parsed: DataFrame, keep: list[str]) -> DataFrame:
    """Valid lines of a parsed DataFrame: ``keep`` columns, then the eight fields."""
    return select_where(parsed, F.col("reason").isNull(), [*keep, *REPORT_FIELDS])


def rejected_lines(parsed: DataFrame, keep: list[str]) -> DataFrame:
    """Invalid lines: ``keep`` columns, the raw line and the reason."""
    return select_where(parsed, F.col("reason").isNotNull(), [*keep, "line", "reason"])


def attach_files(lines: DataFrame, files: DataFrame, cols: list[str]) -> DataFrame:
    """Lines with columns of the file that holds them (joined on file_id).

    A plain equi-join: Spark broadcasts the file table when its measured size
    is under the broadcast threshold and falls back to a sort-merge join
    otherwise, so nothing here assumes how many files there are.
    """
    return lines.join(files.select("file_id", *cols), "file_id", "inner")


def require_valid(parsed: DataFrame, order: Column | None = None) -> None:
    """Raise :class:`InvalidReportLine` if any parsed line is invalid.

    Looks at every line, including lines a later filter would discard.  Only
    one offending line (the first by ``order``, line_id by default) reaches the
    driver.
    """
    order = order if order is not None else F.col("line_id")
    bad = (
        select_where(parsed, F.col("reason").isNotNull(), [order.alias("_o"), "reason", "line"])
        .orderBy("_o")
        .limit(1)
        .collect()
    )
    if bad:
        row = bad[0]
        raise InvalidReportLine(f"{row['reason']}: {row['line']}")


def normalized_lines(parsed: DataFrame, keep: list[str]) -> DataFrame:
    """Valid lines rewritten in canonical comma-separated form."""
    return select_where(parsed, F.col("reason").isNull(), [*keep, canonical_line().alias("line")])
