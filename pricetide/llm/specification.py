"""Reference implementations in plain DuckDB SQL for the exactly specified part of each query. Not designed to scale.

Each statement returns the query's leading columns, omitting those that depend on a trained model or on the template.
"""

from collections.abc import Callable
from importlib.resources import files


def load_query_sql(query: Callable) -> str:
    return (
        files(__package__)
        .joinpath("sql", f"{query.__name__}.sql")
        .read_text(encoding="utf-8")
    )
