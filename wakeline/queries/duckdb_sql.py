"""Reference implementations of the queries in plain DuckDB SQL, over views named after the tables.

The statements favor clarity over scalability and share no code with the Spark implementation, so they
serve as an independent check of its results.
"""

import re
from importlib.resources import files

_SQL_FOLDER = files("wakeline.queries") / "sql"


def expand_shared_sql(sql: str) -> str:
    """Recursively replace each `{name}` placeholder with the statement in `sql/shared/<name>.sql`."""

    def expand_placeholder(match: re.Match) -> str:
        return expand_shared_sql(
            (_SQL_FOLDER / "shared" / f"{match[1]}.sql").read_text()
        )

    return re.sub(r"\{([a-z][a-z0-9_]*)\}", expand_placeholder, sql)


def load_statements() -> dict[str, str]:
    """Load the SQL for every query that has an exact result, keyed by query name."""
    sql_files = (file for file in _SQL_FOLDER.iterdir() if file.name.endswith(".sql"))
    return {
        file.name.removesuffix(".sql"): expand_shared_sql(file.read_text())
        for file in sorted(sql_files, key=lambda file: file.name)
    }
