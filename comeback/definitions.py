"""Reference SQL definitions for jobs that have an exact result.

Each `.sql` file sits next to its job and defines the expected output in DuckDB SQL, without regard
for scalability. The tests compare job output against these queries. An optional first line,
`-- uses: a, b`, lists other definitions that the query reads as tables.
"""

from pathlib import Path

_USES_PREFIX = "-- uses:"


def list_definition_files() -> dict[str, Path]:
    """Return the path of each SQL definition, keyed by name."""
    return {path.stem: path for path in sorted(Path(__file__).parent.rglob("*.sql"))}


def build_definition_sql(name: str) -> str:
    """Build a single query over the input tables, inlining the definition's dependencies as CTEs."""
    sql = list_definition_files()[name].read_text(encoding="utf-8")
    if not sql.startswith(_USES_PREFIX):
        return sql
    header, body = sql.split("\n", 1)
    dependencies = (
        part.strip() for part in header.removeprefix(_USES_PREFIX).split(",")
    )
    ctes = ",\n".join(
        f"{table} AS (\n{build_definition_sql(table)})" for table in dependencies
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{body})"
