"""Reference implementations of the queries in DuckDB SQL.

Each package keeps them in its `sql` directory, one file per query. They favor clarity over speed, and the
tests compare the Spark results against them. A file declares its dependencies in a `-- uses: a, b as c` line,
where `b` overrides any statement or table named `c`. Files may use the macros defined below.
"""

import re
from pathlib import Path

_WHITESPACE_PATTERN = r"[\p{Z}\t-\r\x85]"
_NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_TRIM_SQL = (
    rf"regexp_replace(@, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')"
)
# Decodes decimal character references and the five named HTML entities that price sites use.
_DECODE_ENTITIES_SQL = r"""array_to_string([
    CASE WHEN part LIKE '&#%;' THEN chr(part[3:-2]::INT)
    ELSE coalesce(MAP {'&amp;': '&', '&gt;': '>', '&lt;': '<', '&nbsp;': chr(160), '&quot;': '"'}[part], part) END
    FOR part IN regexp_extract_all(@, '&#\d+;|&\w+;|&|[^&]+')
], '')"""

# `$name(column)` expands to the named expression, with `@` replaced by the column.
_SQL_MACROS = {
    "decoded": _DECODE_ENTITIES_SQL,
    "trim": _TRIM_SQL,
    "key": f"lower({_TRIM_SQL})",
    "number": f"nullif(regexp_extract({_TRIM_SQL}, '{_NUMBER_PATTERN}'), '')",
}


def names() -> set[str]:
    """Return the names of all statements, including those used only as dependencies."""
    return {path.stem for path in Path(__file__).parent.glob("*/sql/*.sql")}


def _load_dependency(dependency_spec: str, statements: dict[str, str]) -> None:
    name, _, alias = dependency_spec.partition(" as ")
    (path,) = Path(__file__).parent.glob(f"*/sql/{name}.sql")
    sql = path.read_text(encoding="utf-8")
    for line in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
        for dependency in line.split(", "):
            _load_dependency(dependency, statements)
    expanded_sql = re.sub(
        r"\$(\w+)\(([\w.]+)\)",
        lambda match: _SQL_MACROS[match[1]].replace("@", match[2]),
        sql,
    )
    statements.setdefault(alias or name, expanded_sql)


def build_statement(name: str) -> str:
    """Build the named statement with its dependencies as CTEs. It expects views named after the tables."""
    statements: dict[str, str] = {}
    _load_dependency(name, statements)
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in statements.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
