"""Each query against its reference SQL run by DuckDB, on a small scale and on odd rows."""

import math

import pytest

from procura.plans import  spending, suppliers
from tests.conftest import data_dir
from tests.oracle import duck


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_capacity_utilisation_matches_reference_sql(spark, scale):
    # Sums of floating-point weights differ in their last digits with the order of addition, so
    # numbers are compared by their relative difference instead of after rounding.
    folder = data_dir(scale)
    got = spending.supplier_capacity_utilisation_job(spark, folder)
    want = duck(folder).sql(spending.SUPPLIER_CAPACITY_UTILISATION_SQL).select(", ".join(got.columns)).fetchall()
    rows = sorted((tuple(r) for r in got.collect()), key=lambda r: r[:2])
    want.sort(key=lambda r: r[:2])
    assert len(rows) == len(want) > 0
    for row, expected in zip(rows, want):
        assert all(math.isclose(x, y, rel_tol=1e-12) if isinstance(x, float) and isinstance(y, float) else x == y
                   for x, y in zip(row, expected)), (row, expected)
