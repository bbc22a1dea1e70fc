"""Every query with a DuckDB check statement returns exactly what the statement returns."""

from __future__ import annotations

import pytest

from compare import assert_same, duck
from revlens.plans import files, check_sql, summaries


def test_assemble_summaries_for_a_fixed_run(spark, sf001):
    got = summaries.assemble_summaries(spark, sf001, as_of="2025-01-02T03:04:05+00:00")
    assert_same(got, duck(sf001), check_sql("assemble_summaries"))
