"""Fault injection: simulate a job being killed by a signal, with no cleanup."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from pricetide.sources import tables


class SimulatedCrash(BaseException):
    pass


@contextmanager
def killed_before_publishing(
    monkeypatch: pytest.MonkeyPatch, table_name: str = ""
) -> Iterator[None]:
    """Inject a crash between writing and committing the named table's files, and assert that the block triggers it."""
    original_publish = tables.publish

    def publish_or_crash(spark, table, change):
        if table.endswith(table_name):
            raise SimulatedCrash
        return original_publish(spark, table, change)

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(tables, "publish", publish_or_crash)
        yield
