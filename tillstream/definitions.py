"""Reference SQL definitions of the queries, in the DuckDB dialect.

Each query that can be expressed in SQL has a `<query name>.sql` file next to its module. These
definitions are written for clarity rather than scale; the tests validate the Spark results against them.
"""

from collections.abc import Callable
from importlib.resources import files


def sql_definition(query: Callable) -> str | None:
    """Return a query's reference SQL over the recorded sales, or None if it has none."""
    statement = read_query_sql(query)
    return statement and with_decoded_tables(statement)


def read_query_sql(query: Callable) -> str | None:
    """Return the contents of a query's SQL file, or None if it has none."""
    sql_file = files(query.__module__.rpartition(".")[0]) / f"{query.__name__}.sql"
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None


def with_decoded_tables(statement: str) -> str:
    """Wrap a statement with the CTEs that decode the recorded tables."""
    decoded_tables_sql = (
        files("tillstream.operators") / "decoded_tables.sql"
    ).read_text(encoding="utf-8")
    return f"{decoded_tables_sql}SELECT * FROM (\n{statement}\n)"
