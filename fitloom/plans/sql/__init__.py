"""DuckDB reference queries that independently compute the expected output of some jobs from the source tables."""

from importlib import resources


def load_sql(name: str) -> str:
    """Return the contents of `<name>.sql`."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
