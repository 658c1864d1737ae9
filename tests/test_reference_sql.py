"""Every query with a fixed result equals its DuckDB statement."""

from __future__ import annotations

import os

import pytest

from lakesmith.catalog import healthcare, listings, shipments
from lakesmith.catalog.reference_sql import reference_sql
from tests.oracle import compare, duck

NAMES = sorted(reference_sql())


def _query(name):
    return next(getattr(m, name) for m in (healthcare, listings, shipments) if hasattr(m, name))


@pytest.fixture(scope="module")
def statements():
    return reference_sql()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_query_matches_reference(spark, data_dir, statements, name, scale):
    folder = os.path.join(data_dir, scale)
    con = duck(folder)
    assert compare(_query(name)(spark, folder), con, statements[name]) == []
