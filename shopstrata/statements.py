"""Reference SQL implementations of the queries.

Each package's ``sql`` directory contains one DuckDB statement per result, written for clarity rather
than scale. Tests compare the Spark jobs' output against them. A statement can select from another
by its file name, and can apply the macros below to a column.
"""

import re
from pathlib import Path

_TIMESTAMP_PATTERN = (
    r"^\s*(\d{4})(?:-(\d\d?)(?:-(\d\d?)(?:[ T](\d\d?)(?::(\d\d?)(?::(\d\d?)(?:\.(\d*))?)?)?"
    r"\s*(?:Z|UTC|GMT)?(?:[+-]\d\d?(?::?\d\d)?)?)?)?)?\s*$"
)
# In each macro, # is the placeholder for the column.
SQL_MACROS = {
    "as_time": f"""[
        if(t.y > '0000' AND t.h <> '24', TRY_CAST(format('{{}}-{{}}-{{}} {{:0>2}}:{{:0>2}}:{{:0>2}}.{{}}0',
            t.y, if(t.m = '', '1', t.m), if(t.d = '', '1', t.d), t.h, t.n, t.s, t.f[:6]
        ) AS TIMESTAMP), NULL)
        FOR t IN [regexp_extract(#, '{_TIMESTAMP_PATTERN}', ['y', 'm', 'd', 'h', 'n', 's', 'f'])]
    ][1]""",
    "as_int": r"TRY_CAST(regexp_extract(#, '^\s*([+-]?\d+)(\.\d*)?\s*$', 1) AS INTEGER)",
    "as_double": r"""TRY_CAST(regexp_extract(
        #, '(?i)^\s*([+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|nan|inf|infinity))\s*$', 1) AS DOUBLE)""",
    "cents": "CAST(CAST(if(abs(#) < 1e16, #, 0) AS VARCHAR) AS DECIMAL(18, 2))",
    "normalized": "trim(translate(lower(#), 'áéíóúãõâêîôûç', 'aeiouaoaeiouc'), ' ')",
}


def _expand_macros(sql: str) -> str:
    macro_pattern = rf"\b({'|'.join(SQL_MACROS)})\(([\w.]+)\)"
    return re.sub(
        macro_pattern, lambda match: SQL_MACROS[match[1]].replace("#", match[2]), sql
    )


def load_statements(*extra_dirs: Path) -> dict[str, str]:
    """Load the SQL statements by name, inlining each statement's dependencies as CTEs."""
    sql_by_name = {
        path.stem: _expand_macros(path.read_text(encoding="utf-8"))
        for folder in (Path(__file__).parent, *extra_dirs)
        for path in sorted(folder.rglob("*.sql"))
    }

    def resolve_cte_order(name: str) -> list[str]:
        dependencies = [
            table
            for table in re.findall(r"(?:FROM|JOIN) (\w+)", sql_by_name[name])
            if table in sql_by_name
        ]
        return [
            *dict.fromkeys(
                cte
                for dependency in dependencies
                for cte in resolve_cte_order(dependency)
            ),
            name,
        ]

    def build_query(name: str) -> str:
        ctes = ",\n".join(
            f"{cte} AS (\n{sql_by_name[cte]})" for cte in resolve_cte_order(name)
        )
        return f"WITH {ctes}\nSELECT * FROM {name}"

    return {name: build_query(name) for name in sql_by_name}
