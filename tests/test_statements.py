"""Compare each named query with its reference SQL, where one exists, on generated, messy and empty tables."""

import pytest

from logtriage.plans.catalog import named_queries
from logtriage.plans.statements import find_sql_files
from tests.support import (
    assert_matches,
    run_concurrently,
    get_selected_cases,
    run_reference_sql,
)

QUERIES = named_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if name in find_sql_files()]


@pytest.fixture(scope="module")
def comparisons(request, spark, spread_spark, folders):
    def compare_with_reference(tables: str, name: str) -> None:
        session = spread_spark if tables == "messy" else spark
        assert_matches(
            QUERIES[name](session, folders[tables]),
            run_reference_sql(name, folders[tables]),
        )

    return run_concurrently(
        compare_with_reference,
        get_selected_cases(
            request, "test_query_matches_its_statement", "tables", "name"
        ),
    )


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
@pytest.mark.parametrize("tables", ["generated", "messy", "empty"])
def test_query_matches_its_statement(comparisons, tables, name):
    comparisons[tables, name].result()


def test_messy_tables_cover_every_rule(folders):
    assert run_reference_sql("attempt_diagnoses", folders["messy"]).aggregate(
        "count(DISTINCT rule_no)"
    ).fetchall() == [(16,)]
