"""Loaders for the SQL files bundled with the package."""

from importlib import resources


def read_sql(package: str, path: str) -> str:
    """Read the SQL file at ``path`` in the subpackage ``package``."""
    return (
        resources.files(f"frostline.{package}")
        .joinpath(path)
        .read_text(encoding="utf-8")
    )


def read_duckdb_query(package: str, name: str) -> str:
    """Return the DuckDB reference query that computes a job's expected output from its inputs.

    Each subpackage's ``duckdb_sql`` folder holds independent SQL reference implementations of its
    Spark jobs, not optimized for scale. They depend on the shared views in
    ``sources/duckdb_sql/shared_views.sql``, which this function prepends.
    """
    shared_views = read_sql("sources", "duckdb_sql/shared_views.sql")
    query = read_sql(package, f"duckdb_sql/{name}.sql")
    return f"{shared_views}\nSELECT * FROM (\n{query})"
