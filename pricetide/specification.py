"""Reference implementations of each query in plain DuckDB SQL, not optimized for scale.

The statements live in the ``sql`` folder next to each query and share the definitions in ``terms.sql``. They expect a
view for each input table. The tests compare every query against its reference SQL.
"""

from collections.abc import Callable
from importlib.resources import files


def get_specification_sql(query: Callable) -> str:
    """Return the complete reference SQL for a function in a package's ``queries`` module."""
    package = query.__module__.rpartition(".")[0]
    return with_shared_definitions(
        files(package)
        .joinpath("sql", f"{query.__name__}.sql")
        .read_text(encoding="utf-8")
    )


def with_shared_definitions(statement: str) -> str:
    """Wrap ``statement`` in a query that includes the shared definitions."""
    definitions = files("pricetide").joinpath("terms.sql").read_text(encoding="utf-8")
    return f"{definitions}\nSELECT * FROM (\n{statement}\n)"
