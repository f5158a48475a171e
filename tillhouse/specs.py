"""SQL specifications: reference DuckDB queries that the tests compare with the Spark results.

Each package stores them in its `sql` folder, one file per query or shared step. A file may select
from any other by name and use the macros below. They favour readability over scalability and are
never run by a Spark job.
"""

from __future__ import annotations

import re
from graphlib import TopologicalSorter
from pathlib import Path

_NUMBER_PATTERN = r"'[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'"
_NORMALIZE_DECIMAL_SQL = "replace(replace($clean(@), '.', ''), ',', '.')"
_LETTERS = r"\p{Lu}\p{Ll}\p{Lt}"

# `$name(column)` expands to the matching template, with the column substituted for `@`.
MACROS = {
    "clean": r"trim(regexp_replace(@, '[\t-\r\x1c-\x20\x{85}\p{Z}]+', ' ', 'g'), ' ')",
    "integer": f"CASE WHEN regexp_full_match($clean(@), {_NUMBER_PATTERN})"
    " AND try_cast($clean(@) AS DECIMAL(38, 18)) % 1 = 0"
    " THEN try_cast(try_cast($clean(@) AS DECIMAL(38, 18)) AS BIGINT) END",
    "money": f"CASE WHEN regexp_full_match({_NORMALIZE_DECIMAL_SQL}, {_NUMBER_PATTERN})"
    f" THEN try_cast({_NORMALIZE_DECIMAL_SQL} AS DECIMAL(18, 4))::DECIMAL(24, 4) END",
    "time": r"CASE WHEN regexp_full_match($clean(@), '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3])(:[0-5]\d){2})?')"
    " AND left($clean(@), 4) BETWEEN '1678' AND '2261' THEN try_cast($clean(@) AS TIMESTAMP) END",
    "hour_key": "strftime(@, '%Y%m%d%H')::BIGINT",
    "hour_bucket": "CASE WHEN hour(@) BETWEEN 6 AND 12 THEN 'morning'"
    " WHEN hour(@) BETWEEN 13 AND 19 THEN 'afternoon' ELSE 'night' END",
    "title": "CASE WHEN @ = '' THEN '' ELSE list_aggregate([upper(run[1]) || lower(run[2:]) FOR run IN"
    f" regexp_extract_all(@, '[{_LETTERS}]+|[^{_LETTERS}]+')], 'string_agg', '') END",
    "total": "coalesce(sum(@), 0)",
    "snap": "CASE WHEN abs(@) < 1e-9 THEN 0 ELSE @ END",
}


def _expand_macros(sql: str, amount: str) -> str:
    macros = {**MACROS, "amount": amount}
    while call := re.search(r"\$(\w+)\(([\w.]+)\)", sql):
        sql = sql.replace(call[0], f"({macros[call[1]].replace('@', call[2])})")
    return sql.strip()


def find_specification_files(*extra_roots: Path) -> dict[str, Path]:
    """Map each query and shared step to its SQL file, searching the library and any `extra_roots`."""
    roots = [Path(__file__).parent, *extra_roots]
    return {path.stem: path for root in roots for path in root.glob("*/sql/*.sql")}


def build_specification_sql(name: str, *extra_roots: Path) -> str:
    """Build a query's self-contained SQL statement over the input tables, with its dependencies as CTEs.

    `$amount(column)` keeps monetary values exact in intermediate steps and casts them to double in the result.
    """
    files = find_specification_files(*extra_roots)
    sql_by_step: dict[str, str] = {}
    dependencies: dict[str, list[str]] = {}
    pending = [name]
    while pending:
        step = pending.pop()
        sql_by_step[step] = files[step].read_text(encoding="utf-8")
        dependencies[step] = sorted(
            files.keys() & set(re.findall(r"(?:FROM|JOIN) (\w+)", sql_by_step[step]))
        )
        pending += [
            dependency
            for dependency in dependencies[step]
            if dependency not in sql_by_step
        ]
    *steps, _ = TopologicalSorter(dependencies).static_order()
    result_sql = _expand_macros(sql_by_step[name], amount="@::DOUBLE")
    ctes = [
        f"{step} AS (\n{_expand_macros(sql_by_step[step], amount='@')}\n)"
        for step in steps
    ]
    return (
        "WITH "
        + ",\n".join([*ctes, f"result AS (\n{result_sql}\n)"])
        + "\nSELECT * FROM result"
    )
