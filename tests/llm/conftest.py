"""Small tables with the rows that operators must survive: nulls, empty texts, repeats and ties."""

import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))


@pytest.fixture(scope="session")
def documents(spark):
    """Build documents from texts; ids count from 0. ``shard`` and ``size`` are columns that clash."""
    def make(texts, ids=None):
        rows = [(i, t, "x", 1) for i, t in zip(ids or range(len(texts)), texts)]
        return spark.createDataFrame(rows, "doc_id long, text string, shard string, size int")
    return make
