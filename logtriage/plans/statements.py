"""Reference implementations of the queries in DuckDB SQL, used by the tests to validate the Spark results.

A ``.sql`` file can reference another by name, as if it were a table. A ``{{name}}`` placeholder instead inlines the
other statement with the enclosing CTEs in scope, so the same statement can run on different inputs.
"""

import re
from collections.abc import Iterable, Mapping
from pathlib import Path

_TABLE_REF_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")
_CTE_NAME_PATTERN = re.compile(r"\b(\w+) AS \(")
_PLACEHOLDER_PATTERN = re.compile(r"\{\{(\w+)\}\}")


def find_sql_files(extra_dirs: Iterable[Path] = ()) -> dict[str, Path]:
    return {
        path.stem: path
        for sql_dir in (Path(__file__).parent, *extra_dirs)
        for path in sql_dir.rglob("*.sql")
    }


def build_sql(name: str, extra_dirs: Iterable[Path] = ()) -> str:
    """Build the named statement with its dependencies as CTEs, ready to run against a data directory's tables."""
    return _compose_sql(name, find_sql_files(extra_dirs), given=frozenset())


def _compose_sql(name: str, files: Mapping[str, Path], given: frozenset[str]) -> str:
    ctes: dict[str, str] = {}

    def visit(cte_name: str) -> None:
        sql = files[cte_name].read_text(encoding="utf-8")
        for table in _TABLE_REF_PATTERN.findall(sql):
            if table in files and table not in ctes and table not in given:
                visit(table)
        ctes_in_scope = given.union(_CTE_NAME_PATTERN.findall(sql))
        ctes[cte_name] = _PLACEHOLDER_PATTERN.sub(
            lambda match: _compose_sql(match[1], files, ctes_in_scope), sql
        )

    visit(name)
    definitions = ",\n".join(
        f"{table} AS MATERIALIZED (\n{sql})" for table, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"
