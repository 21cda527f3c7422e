"""Column expressions shared by the reports.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation; none of them is a Python UDF.
"""

from __future__ import annotations

import sys
import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadwatch.schema import MPS_TO_MPH, REPORT_FIELDS, REPORT_TYPES

# ASCII whitespace: space, tab, LF, VT, FF, CR.
ASCII_SPACE = r"[ \t\n\x0B\f\r]"
# A delimiter is a comma or semicolon plus any ASCII whitespace right after it.
DELIMITER_PATTERN = r"[,;]" + ASCII_SPACE + "*"
# Delimiters at the very end of a line produce empty trailing fields, which a
# split drops; removing them first gives the same field list.  The possessive
# loop needs no stack, however many there are.
TRAILING_DELIMITERS_PATTERN = r"(?<![,;])[,;][,; \t\n\x0B\f\r]*+\z"
# One carriage return at the end of a line (files with CRLF endings).
TRAILING_CR_PATTERN = r"\r\z"
# A field after digit folding: optional sign, then one or more digits.
INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
# A field with decimal digits of any script (folded to ASCII before parsing).
UNICODE_INTEGER_PATTERN = r"\A[+-]?\p{Nd}+\z"

INVALID_RECORD = "Invalid record"
INVALID_FIELD = "Invalid field"


@lru_cache(maxsize=1)
def unicode_digit_folding() -> tuple[str, str]:
    """Every non-ASCII Unicode decimal digit, and the ASCII digit it stands for.

    Integer parsing accepts a decimal digit of any script by its value; the
    table is derived from the Unicode database rather than written out.
    """
    src, dst = [], []
    for code in range(sys.maxunicode + 1):
        ch = chr(code)
        if "0" <= ch <= "9":
            continue
        if unicodedata.category(ch) == "Nd":
            src.append(ch)
            dst.append(str(unicodedata.decimal(ch)))
    return "".join(src), "".join(dst)


def strip_line(line: Column) -> Column:
    """Drop one trailing carriage return and the delimiters that end a line."""
    no_cr = F.regexp_replace(line, TRAILING_CR_PATTERN, "")
    return F.regexp_replace(no_cr, TRAILING_DELIMITERS_PATTERN, "")


def split_fields(line: Column) -> Column:
    """The fields of a delimited line, trailing empty fields dropped."""
    return F.split(strip_line(line), DELIMITER_PATTERN, -1)


def parse_integer(field: Column, data_type) -> Column:
    """Strictly parse one field: sign and digits of any script, within range.

    Returns null when the field is not an integer or does not fit the type.
    """
    src, dst = unicode_digit_folding()
    folded = F.translate(field, src, dst)
    return F.when(field.rlike(INTEGER_PATTERN), field.try_cast(data_type)).when(
        field.rlike(UNICODE_INTEGER_PATTERN), folded.try_cast(data_type)
    )


def parsed_values(fields: Column) -> list[Column]:
    """The eight typed report values of a field array, by position."""
    return [
        parse_integer(F.get(fields, i), REPORT_TYPES[name]).alias(name)
        for i, name in enumerate(REPORT_FIELDS)
    ]


def reject_reason(fields: Column, values: list[Column]) -> Column:
    """Why a line is rejected: wrong field count, then any unparsable field."""
    any_bad = F.lit(False)
    for value in values:
        any_bad = any_bad | value.isNull()
    return (
        F.when(F.size(fields) != len(REPORT_FIELDS), F.lit(INVALID_RECORD))
        .when(any_bad, F.lit(INVALID_FIELD))
    )


def canonical_line(null_text: str | None = None) -> Column:
    """The eight report fields as one comma-separated line in file order.

    Integers are plain decimal (minus sign, no plus, no leading zeros).  A null
    field is written as ``null_text``; with None the whole line is null.
    """
    parts = []
    for name in REPORT_FIELDS:
        text = F.col(name).cast("string")
        parts.append(F.coalesce(text, F.lit(null_text)) if null_text is not None else text)
    if null_text is None:
        return F.concat(*[p if i == 0 else F.concat(F.lit(","), p) for i, p in enumerate(parts)])
    return F.concat_ws(",", *parts)


def speed_from_extent(min_pos: Column, max_pos: Column, t1: Column, t2: Column) -> Column:
    """Average speed in mph over a distance and duration, null for no duration.

    Computed as ((max_pos - min_pos) / (t2 - t1)) * 2.23694 in doubles, in
    that order and unrounded.
    """
    duration = t2.cast("long") - t1.cast("long")
    distance = (max_pos - min_pos).cast("double")
    return F.when(duration != 0, (distance / duration.cast("double")) * F.lit(MPS_TO_MPH))


def truncated_mean(total: Column, count: Column) -> Column:
    """Integer sum divided by a count, truncated toward zero, as an int."""
    return F.when(count != 0, (total.cast("long") / count.cast("long")).cast("long").cast("int"))


def segment_bit(seg: Column, first_seg: int) -> Column:
    """A one-bit mask for a segment, counted from the zone's first segment."""
    return F.call_function("shiftleft", F.lit(1).cast("long"), seg - F.lit(first_seg))


def ntz_epoch_seconds(ts: Column) -> Column:
    """Whole seconds since 1970 of a TIMESTAMP_NTZ column, read as UTC.

    Independent of the session time zone (no cast to a zoned timestamp).
    """
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_diff("SECOND", epoch, ts)


def report_time(time_s: Column, base_epoch_s: int) -> Column:
    """The instant a report time stands for, as a TIMESTAMP; 64-bit, no overflow."""
    return F.timestamp_seconds(time_s.cast("long") + F.lit(base_epoch_s).cast("long"))


# Offsets that make both parts of a delivery order non-negative, and the
# factor that keeps the sequence number in the low 64 bits.
_MICROS_OFFSET = str(2**61)
_SEQ_OFFSET = str(2**63)
_SEQ_SPAN = str(2**64)


def _dec(text: str) -> Column:
    return F.lit(text).cast("decimal(38,0)")


def delivery_order(arrived_at: Column, seq: Column) -> Column:
    """(arrival instant, sequence number) as one DECIMAL(38,0) in the same order.

    A primitive aggregate buffer keeps ``min``/``max`` of it in Spark's hash
    aggregation; ``min(struct(...))`` would force a sort-based aggregation of
    every row.  Exact for arrival times within 2**61 microseconds of 1970.
    """
    micros = F.unix_micros(arrived_at).cast("decimal(38,0)") + _dec(_MICROS_OFFSET)
    return micros * _dec(_SEQ_SPAN) + (seq.cast("decimal(38,0)") + _dec(_SEQ_OFFSET))


def delivery_seq(order: Column) -> Column:
    """The sequence number packed in a :func:`delivery_order` value."""
    return (order % _dec(_SEQ_SPAN) - _dec(_SEQ_OFFSET)).cast("long")


def delivery_time(order: Column) -> Column:
    """The arrival instant packed in a :func:`delivery_order` value."""
    return F.timestamp_micros((F.floor(order / _dec(_SEQ_SPAN)) - _dec(_MICROS_OFFSET)).cast("long"))
