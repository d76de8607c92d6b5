"""Reference SQL definitions that the tests compare job output against.

Definitions live in each package's ``sql`` directory and use the DuckDB dialect. They favour obvious
correctness over speed, and no job runs them. A definition can select from another by file name,
and each ``-- With <definition> in place of <table>.`` directive overrides one raw table.
"""

import re
from functools import cache
from pathlib import Path

_TABLE_REFERENCE_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+([a-z_]+)")
_SUBSTITUTION_PATTERN = re.compile(r"-- With (\w+) in place of (\w+)\.")


def get_definition_sql(name: str) -> str:
    """Return the definition ``name`` as a single SQL statement over the raw tables."""
    statement = build_standalone_query(f"SELECT * FROM {name}")
    for definition, table in _SUBSTITUTION_PATTERN.findall(_load_sql_files()[name]):
        ctes = f"new_{table} AS ({get_definition_sql(definition)}), {table} AS (FROM new_{table})"
        statement = f"WITH {ctes} FROM ({statement})"
    return statement


def build_standalone_query(query: str) -> str:
    """Return ``query`` with its direct and transitive dependencies prepended as CTEs."""
    dependencies: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        for name in _TABLE_REFERENCE_PATTERN.findall(sql):
            if name in _load_sql_files() and name not in dependencies:
                collect_dependencies(_load_sql_files()[name])
                dependencies[name] = _load_sql_files()[name]

    collect_dependencies(query)
    ctes = [f"{name} AS (\n{sql})" for name, sql in dependencies.items()]
    return f"WITH {', '.join([*ctes, f'answer AS ({query})'])} SELECT * FROM answer"


def list_definition_names() -> list[str]:
    """Return the sorted names of all definitions."""
    return sorted(_load_sql_files())


@cache
def _load_sql_files() -> dict[str, str]:
    files = Path(__file__).parent.glob("*/sql/*.sql")
    return {file.stem: file.read_text(encoding="utf-8") for file in files}
