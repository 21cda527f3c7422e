"""Lines and text files that are hard on the parser or on the order of reports."""

from __future__ import annotations

import os

from roadwatch.plans import jobs
from roadwatch.sources.lines import parse_lines

REPORT = "71562,281955,95,6,1,0,46,74300"


def test_very_long_delimiter_tails(spark):
    # Made-up lines: a valid one and an invalid one, each with 100,000 delimiters behind it.
    lines = spark.createDataFrame([(1, REPORT + "," * 100_000), (2, "x" + "; " * 50_000)], "line_id long, line string")
    reasons = {row.line_id: row.reason for row in parse_lines(lines).select("line_id", "reason").collect()}
    assert reasons == {1: None, 2: "Invalid record"}


def test_text_lines_follow_the_time_of_their_files(spark, tmp_path):
    for day, count in ((1, 2), (2, 5), (3, 3)):
        path = tmp_path / f"day{day}.csv"
        path.write_text("".join(f"{day},{i}\n" for i in range(count)))
        os.utime(path, (1_000_000 + day, 1_000_000 + day))
    found = jobs.read_text_lines(spark, str(tmp_path)).orderBy(*jobs.TEXT_ORDER).collect()
    assert [row.line for row in found] == [f"{d},{i}" for d, n in ((1, 2), (2, 5), (3, 3)) for i in range(n)]
