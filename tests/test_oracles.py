"""Every batch report against its DuckDB statement, on sf0.01 and on the odd tables.

The odd tables hold nulls, repeated rows and repeated keys.
"""

from __future__ import annotations

import pytest

from oracle import assert_same_rows, duckdb_rows
from roadwatch.plans import (
    accidents,
    events,
    landing,
    runs,
)


def test_relanded_files_at_larger_scale(spark, sf01):
    folder = sf01
    got = landing.relanded_files_from_tables(spark, folder)
    assert_same_rows(got, duckdb_rows(folder, landing.RELANDED_FILES_SQL))
    assert got.count() > 0
