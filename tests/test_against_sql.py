"""Every query with a DuckDB statement returns the same rows as that statement."""

import pytest

from tests.compare import diff, duck, duck_rows, spark_rows
from tests.conftest import data_dir
from tutorstar import runs
from tutorstar.sql import statements

STATEMENTS = statements()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_query_matches_statement(spark, folder, name):
    root = data_dir(folder)
    got = getattr(runs, name)(spark, root)
    expected = duck_rows(duck(root), STATEMENTS[name], got.columns)
    actual = spark_rows(got)
    assert actual == expected, diff(actual, expected)
