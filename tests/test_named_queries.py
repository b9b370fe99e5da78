"""Tests that each named query matches its reference SQL on sample, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from cartlake.plans.catalog import QUERIES
from cartlake.plans.statements import load_statements
from cartlake.session import overridden
from tests.comparison import assert_matches_sql, collect_rows

STATEMENTS = load_statements()


@pytest.fixture(scope="class")
def comparisons(request, spark):
    """Run the comparisons for a class's selected tests concurrently, since a single one leaves most cores idle."""
    data_dir = request.getfixturevalue(request.cls.folder)

    def check_query(name: str) -> None:
        result = QUERIES[name](spark, data_dir)
        if name in STATEMENTS:
            assert_matches_sql(result, data_dir, STATEMENTS[name])
        else:
            assert collect_rows(result) == []

    query_names = [
        test.callspec.params["name"]
        for test in request.session.items
        if test.cls is request.cls
    ]
    with overridden(spark, request.cls.settings), ThreadPoolExecutor(5) as pool:
        yield {name: pool.submit(check_query, name) for name in query_names}


class TestOnTheSample:
    folder, settings = "sample_dir", {}

    @pytest.mark.parametrize("name", STATEMENTS)
    def test_query(self, comparisons, name):
        comparisons[name].result()


class TestOnAwkwardRowsWithHotKeysInAnotherTimeZone:
    folder = "awkward_dir"
    settings = {
        "spark.cartlake.rowsPerLane": "8",
        "spark.sql.session.timeZone": "America/St_Johns",
    }

    @pytest.mark.parametrize("name", STATEMENTS)
    def test_query(self, comparisons, name):
        comparisons[name].result()


class TestOnEmptyTables:
    """Queries without reference SQL must return no rows on empty input."""

    folder, settings = "empty_dir", {}

    @pytest.mark.parametrize("name", QUERIES)
    def test_query(self, comparisons, name):
        comparisons[name].result()
