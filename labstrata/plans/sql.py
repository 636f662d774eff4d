"""Reference implementations of the queries in DuckDB SQL.

The statements favour clarity over speed: they enumerate all pairs and sort entire groups. They serve
as a readable specification of each result, and the tests validate the Spark jobs against them.
"""

from pathlib import Path

_PLANS_DIR = Path(__file__).parent


def load_statements() -> dict[str, str]:
    """Return complete SQL statements by query name; each reads from views named after the input tables."""
    return {
        file.stem: with_common_ctes(file.read_text("utf-8"))
        for file in sorted(_PLANS_DIR.glob("*/*.sql"))
    }


def with_common_ctes(query: str) -> str:
    """Prepend the CTEs shared by all statements, such as `valid_exams`, to the query."""
    common_ctes = (_PLANS_DIR / "common_tables.sql").read_text("utf-8")
    return f"{common_ctes}SELECT * FROM (\n{query})"
