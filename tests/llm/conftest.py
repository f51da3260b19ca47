"""Helpers for tests on small tables that the tests build themselves."""

from __future__ import annotations

import pytest


@pytest.fixture(scope="session")
def table(spark):
    """Make a DataFrame from rows and a schema, dealt over a few partitions."""

    def make(rows, schema, partitions=3):
        return spark.createDataFrame(rows, schema).repartition(partitions)

    return make
