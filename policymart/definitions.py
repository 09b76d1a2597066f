"""Reference SQL definitions of the queries, used to validate results with DuckDB.

Each statement is a file in the ``sql`` folder next to its query. A ``-- uses: a, b`` header exposes
other statements as CTEs. An ``-- after reload: a`` header exposes ``reloaded_a``: statement ``a``
evaluated on the history tables after a feed reload. Likewise, ``-- after restatement: a`` exposes
``restated_a``, evaluated on the history tables with late-arriving rows merged in.
"""

import re
from collections.abc import Mapping
from functools import cache
from pathlib import Path

# Maps each history table to the name suffix of its reloaded and restated statements.
_HISTORIES = {
    "customer_history": "customers",
    "policy_history": "policies",
    "flag_history": "flags",
}
_CHANGES = {"after reload": "reloaded", "after restatement": "restated"}


def sql_definition(name: str) -> str:
    """Return a self-contained DuckDB statement over the input tables."""
    return _with_ctes(_resolve_dependencies(name), _load_statements()[name])


def has_sql_definition(name: str) -> bool:
    """Return whether the query has a SQL definition. Estimates and trained models have none."""
    return name in _load_statements()


@cache
def _load_statements() -> dict[str, str]:
    folders = (Path(__file__).parent / package for package in ("plans", "streaming"))
    files = (file for folder in folders for file in folder.glob("**/sql/*.sql"))
    return {file.stem: file.read_text(encoding="utf-8") for file in files}


def _resolve_dependencies(name: str) -> dict[str, str]:
    """Return a statement's direct and transitive dependencies in topological order."""
    ctes = {}

    def add_dependency(dep: str) -> None:
        ctes.update({**_resolve_dependencies(dep), dep: _load_statements()[dep]})

    for dep in _parse_header_list(name, "uses"):
        add_dependency(dep)
    for header, prefix in _CHANGES.items():
        history_ctes = {
            table: f"FROM {prefix}_{suffix}\n" for table, suffix in _HISTORIES.items()
        }
        for dep in _parse_header_list(name, header):
            for suffix in _HISTORIES.values():
                add_dependency(f"{prefix}_{suffix}")
            ctes[f"{prefix}_{dep}"] = _with_ctes(history_ctes, sql_definition(dep))
    return ctes


def _parse_header_list(name: str, header: str) -> list[str]:
    lines = re.findall(f"^-- {header}: (.+)$", _load_statements()[name], re.MULTILINE)
    return [dep for line in lines for dep in line.split(", ")]


def _with_ctes(ctes: Mapping[str, str], statement: str) -> str:
    cte_sql = ",\n".join(
        f"{table} AS (\n{definition})" for table, definition in ctes.items()
    )
    return f"WITH {cte_sql}\nSELECT * FROM (\n{statement})\n" if ctes else statement
