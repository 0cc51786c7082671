"""Independent DuckDB SQL reference implementations of selected corpus jobs, run against the source tables."""

from importlib import resources


def load_statement(name: str) -> str:
    """Read `<name>.sql` from this package."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
