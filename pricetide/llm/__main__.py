"""Run one of the corpus queries on a folder of tables, and write its result as Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from pricetide.llm import queries


def main(argv: Sequence[str] | None = None) -> None:
    queries_by_name = {
        name: query
        for name, query in inspect.getmembers(queries, inspect.isfunction)
        if query.__module__ == queries.__name__
        and "folder" in inspect.signature(query).parameters
    }
    parser = argparse.ArgumentParser(
        prog="python -m pricetide.llm", description=__doc__
    )
    parser.add_argument("query", choices=queries_by_name)
    parser.add_argument("data", help="the folder of input tables")
    parser.add_argument("output", help="a new folder for the result")
    args = parser.parse_args(argv)
    queries_by_name[args.query](
        SparkSession.builder.getOrCreate(), args.data
    ).write.parquet(args.output)


if __name__ == "__main__":
    main()
