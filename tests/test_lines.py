"""Line parsing: accepted variations, rejection reasons, round trips.

The lines here are made up for the tests, including the deliberately broken ones.
"""

from __future__ import annotations

import pytest
from hypothesis import given
from hypothesis import strategies as st
from roadwatch.sources.lines import parse_lines

CASES = [
    ("0,1,91,0,1,0,10,16000", None),
    ("0;1;91;0;1;0;10;16000", None),
    ("0, 1;  91,0,1,0,10,16000", None),
    ("0,1,91,0,1,0,10,16000,, ;", None),
    ("+0,1,-5,0,1,0,10,3000000000", None),
    ("0,1,91,0,1,0,10,16000\r", None),
    ("0,\t1,\x0b91,\x0c0,1,0,10,16000", None),
    ("٠,١,٩١,0,1,0,10,16000", None),
    ("０,１,91,0,1,0,10,16000", None),
    ("000000000000000000000000000000000000000000000000000000000000042,1,91,0,1,0,10,16000", None),
    ("0,1,91,0,1,0,10", "Invalid record"),
    ("0,1,91,0,1,0,10,", "Invalid record"),
    ("0,1,91,0,1,0,10,16000,9", "Invalid record"),
    ("", "Invalid record"),
    ("   ", "Invalid record"),
    (",,,,", "Invalid record"),
    (" 0,1,91,0,1,0,10,16000", "Invalid field"),
    ("0,1 ,91,0,1,0,10,16000", "Invalid field"),
    ("0,1,91,0,1,0,10,16000 ", "Invalid field"),
    ("0,1,,0,1,0,10,16000", "Invalid field"),
    ("0,1,91.5,0,1,0,10,16000", "Invalid field"),
    ("2147483648,1,91,0,1,0,10,16000", "Invalid field"),
    ("0,1,91,0,1,0,10,9223372036854775808", "Invalid field"),
    ("Time,VID,Spd,XWay,Lane,Dir,Seg,Pos", "Invalid field"),
    ("0, 1,91,0,1,0,10,16000", "Invalid field"),
    ("0,1,null,0,1,0,10,16000", "Invalid field"),
    ("0,1,91,0,1,0,10,16000\n", "Invalid field"),
    ("0,1,91,0,1,0,10,16000\x00", "Invalid field"),
]


def frame(spark, lines):
    return spark.createDataFrame(
        [(i, 7, i + 1, line) for i, line in enumerate(lines)], "line_id BIGINT, file_id BIGINT, line_no INT, line STRING"
    )


def test_reasons(spark):
    parsed = parse_lines(frame(spark, [c[0] for c in CASES])).orderBy("line_id").collect()
    assert [r["reason"] for r in parsed] == [c[1] for c in CASES]


def test_values_of_valid_lines(spark):
    parsed = parse_lines(frame(spark, ["+0,1,-5,0,1,0,10,3000000000", "٠,١,٩١,0,1,0,10,16000"])).orderBy("line_id")
    rows = [tuple(r)[4:12] for r in parsed.collect()]
    assert rows == [(0, 1, -5, 0, 1, 0, 10, 3000000000), (0, 1, 91, 0, 1, 0, 10, 16000)]


field32 = st.integers(min_value=-(2**31), max_value=2**31 - 1)
field64 = st.integers(min_value=-(2**63), max_value=2**63 - 1)
