"""Every report with reference SQL returns exactly what the SQL states.

Runs at sf0.01 and on the small tables full of odd rows (nulls, repeats,
repeated keys).
"""

from __future__ import annotations

import pytest

from clicktrends import runners
from clicktrends.plans import sql
from tests.helpers import assert_same_rows, duck_rows

REPORTS = [name for name in sql.names() if hasattr(runners, name)]
ORDERED = {"top_publishers_report", "report_csv_roundtrip"}


@pytest.mark.parametrize("name", REPORTS)
@pytest.mark.parametrize("tables", ["sf001", "odd_dir"])
def test_matches_reference_sql(spark, request, name, tables):
    folder = request.getfixturevalue(tables)
    result = getattr(runners, name)(spark, folder)
    cols, expected = duck_rows(folder, sql.load(name))
    assert result.columns == cols
    actual = result.collect()
    assert_same_rows(actual, expected, ordered=name in ORDERED)
