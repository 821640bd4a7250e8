"""Parquet tables with atomic commits.

Data is stored in fragments, ``_data/write=<name>/<partition>=<number>``; the current version lists the active ones.
Appends and compactions can run concurrently. Concurrent writes that replace the same rows conflict: the later fails.
"""

import logging
from collections import defaultdict
from collections.abc import Callable, Collection, Iterable, Sequence
from contextlib import suppress
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import xxhash64

from pricetide.functions import aliased_columns
from pricetide.sources import files
from pricetide.sources.partitions import Partitioning
from pricetide.sources.scratch import (
    new_owned_path,
    materialize,
    remove_if_owned,
    schedule_removal,
    step_scratch,
)
from pricetide.sources.versions import (
    DATA,
    PartitionFilter,
    Fragment,
    Version,
    current_version,
    to_schema_ddl,
    publish,
)

log = logging.getLogger(__name__)

# The epoch of rows written before the table's stream started.
PRE_STREAM_EPOCH = -1
TARGET_FILE_BYTES = 128 * 2**20
# Auto-compaction runs once a partition has this many small fragments at the same level.
FRAGMENTS_PER_LEVEL = 8


class WriteConflictError(RuntimeError):
    """Raised when a concurrent job has already replaced rows that this write would replace."""


class Table:
    """A table with a declared schema. A table that has never been written reads as empty.

    An external plain Parquet file or folder can be read and overwritten as a table, but not appended to.
    """

    # Sort columns for compaction, so that filters on them can skip most of a large file.
    sorted_by: Sequence[str] = ()

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partitioned_by: Sequence[Partitioning] = (),
    ):
        self.spark = spark
        self.path = path
        self.data = f"{path}/{DATA}"
        self.schema = schema
        self.partitions = {
            partitioning.name: partitioning.value for partitioning in partitioned_by
        }

    @property
    def columns(self) -> list[str]:
        return self._empty.columns

    def version(self) -> Version:
        return current_version(self.spark, self.path)

    def exists(self) -> bool:
        """Return whether the path holds a committed version or plain Parquet data."""
        return self.version().number > 0 or self._is_plain_parquet()

    def has_epoch(self, epoch: int) -> bool:
        """Return whether this micro-batch, or a later one, has committed a write marked with its ``epoch``."""
        return self.version().marks.get("epoch", PRE_STREAM_EPOCH - 1) >= epoch

    def read(self, partition_filter: PartitionFilter | None = None) -> DataFrame:
        """Read the current snapshot, optionally filtered by partition. Later commits are not visible in it."""
        version = self.version()
        if not version.number and self._is_plain_parquet():
            return (
                self.spark.read.schema(self.schema)
                .parquet(self.path)
                .select(self.columns)
            )
        return self._rows(version, version.pieces_in(partition_filter))

    def replace(self, rows: DataFrame, **marks) -> None:
        """Atomically overwrite the table with ``rows``. Readers see the old data until the write commits."""
        stored = self._stored_form(rows)
        new_version = Version(
            0,
            dict(stored.dtypes),
            list(self.partitions),
            tuple(self._write(stored)),
            marks,
        )
        self._publish(lambda _: new_version)

    def append(self, rows: DataFrame, **marks) -> None:
        self._exchange((), rows, **marks)

    def replace_partitions(
        self, partition_filter: PartitionFilter, rows: DataFrame, **marks
    ) -> None:
        """Clear the matching partitions and add ``rows`` in a single commit."""
        self._exchange(self.version().pieces_in(partition_filter), rows, **marks)

    def compact(self, target_bytes: int = TARGET_FILE_BYTES) -> "Compaction":
        """Merge each partition's small files into files of about ``target_bytes``, skipping compacted partitions."""
        compaction = self.prepare_compaction(target_bytes)
        compaction.commit()
        return compaction

    def prepare_compaction(self, target_bytes: int = TARGET_FILE_BYTES) -> "Compaction":
        """Write the files for ``compact`` without committing them."""
        self._require_same_layout()
        version = self.version()
        groups = _group_fragments(
            self._small_pieces(version, target_bytes), lambda piece: piece.partition
        )
        fragmented = [
            group
            for group in groups
            if len(group) > 1 or (group[0].files > 1 and not group[0].level)
        ]
        return self._merge(
            version, [piece for group in fragmented for piece in group], target_bytes
        )

    def tidy(self) -> None:
        """Run tiered compaction after a load. Each row is rewritten only a few times, even across many loads."""
        version = self.version()
        groups = _group_fragments(
            self._small_pieces(version, TARGET_FILE_BYTES),
            lambda piece: (piece.partition, piece.level),
        )
        if to_compact := [
            piece
            for group in groups
            if len(group) >= FRAGMENTS_PER_LEVEL
            for piece in group
        ]:
            with suppress(WriteConflictError):
                self._merge(version, to_compact, TARGET_FILE_BYTES).commit()

    def _rows(self, version: Version, pieces: Collection[Fragment]) -> DataFrame:
        """Read the declared columns from the fragments. Columns that have not been written yet are null."""
        return self._scan(version, pieces).select(self.columns)

    def _stored_form(self, rows: DataFrame) -> DataFrame:
        """Project ``rows`` onto the storage schema."""
        return rows.select(self.columns)

    def _settled(self, stored: DataFrame) -> DataFrame:
        """Reconcile rows merged from multiple fragments. Keeps all rows by default."""
        return stored

    def _scan(self, version: Version, pieces: Collection[Fragment]) -> DataFrame:
        """Read the stored and partition columns, scanning only the given fragments' folders."""
        schema = to_schema_ddl(
            dict(self._empty.dtypes)
            | version.columns
            | dict.fromkeys(self.partitions, "bigint")
        )
        if not pieces:
            return _empty_dataframe(self.spark, schema)
        reader = self.spark.read.schema(f"{schema}, write string").option(
            "basePath", self.data
        )
        return reader.parquet(
            *(f"{self.data}/{piece.folder}" for piece in pieces)
        ).drop("write")

    def _exchange(self, old: Collection[Fragment], rows: DataFrame, **marks) -> None:
        """Replace the ``old`` fragments with ``rows``, merging their columns into the table schema."""
        self._require_same_layout()
        stored = self._stored_form(rows)
        self._swap(old, self._write(stored), dict(stored.dtypes), marks)

    def _require_same_layout(self) -> None:
        version = self.version()
        is_incompatible = (
            version.partitions != list(self.partitions)
            if version.number
            else self._is_plain_parquet()
        )
        if is_incompatible:
            raise ValueError(
                f"the table at {self.path} was not written with partitions {', '.join(self.partitions)}"
            )

    def _swap(
        self,
        old: Collection[Fragment],
        new: Sequence[Fragment],
        columns: dict[str, str],
        marks: dict,
    ) -> None:
        def update_version(version: Version) -> Version:
            if not (removed := set(old)) <= set(version.pieces):
                for write_folder in {piece.write for piece in new}:
                    remove_if_owned(self.spark, f"{self.data}/{write_folder}")
                raise WriteConflictError(
                    f"another job has changed the table at {self.path}"
                )
            active = (piece for piece in version.pieces if piece not in removed)
            return Version(
                0,
                version.columns | columns,
                list(self.partitions),
                (*active, *new),
                version.marks | marks,
            )

        self._publish(update_version)

    def _publish(self, update_version: Callable[[Version], Version]) -> None:
        previous = self.version()
        current = publish(self.spark, self.path, update_version)
        removed = set(previous.pieces) - set(current.pieces)
        active_writes = {piece.write for piece in current.pieces}
        stale_folders = {
            piece.folder if piece.write in active_writes else piece.write
            for piece in removed
        }
        schedule_removal(
            self.spark, (f"{self.data}/{folder}" for folder in stale_folders)
        )

    def _write(self, stored: DataFrame) -> list[Fragment]:
        """Write rows, rebalancing so that small partitions get one file each and large ones are split across tasks."""
        df = stored.select("*", *aliased_columns(**self.partitions))
        return self._write_files(
            df.hint("rebalance", *self.partitions) if self.partitions else df
        )

    def _write_files(self, df: DataFrame) -> list[Fragment]:
        """Write to a new, uncommitted folder and return its fragments. Partial output is removed on failure."""
        if set(self.path) & set("*?[]{}\\"):
            raise ValueError(
                f"Spark would take {self.path} for a pattern, and not find the table again"
            )
        folder = new_owned_path(self.data, self.version().next_write)
        try:
            df.write.partitionBy(*self.partitions).parquet(folder)
        except Exception:
            remove_if_owned(self.spark, folder)
            raise
        depth = len(self.partitions)
        sizes_by_folder = defaultdict(list)
        for entry in files.glob_status(
            self.spark, f"{folder}{'/*=*' * depth}/*.parquet"
        ):
            sizes_by_folder["/".join(entry.path.split("/")[-depth - 2 : -1])].append(
                entry.size
            )
        return [
            Fragment(leaf_folder, len(sizes), sum(sizes))
            for leaf_folder, sizes in sizes_by_folder.items()
        ]

    def _small_pieces(self, version: Version, target_bytes: int) -> list[Fragment]:
        """Return fragments with undersized files, excluding the latest micro-batch because it may be replayed."""
        epoch_write = version.marks.get("epoch_write")
        return [
            piece
            for piece in version.pieces
            if piece.size < piece.files * target_bytes and piece.write != epoch_write
        ]

    def _merge(
        self, version: Version, pieces: Sequence[Fragment], target_bytes: int
    ) -> "Compaction":
        """Rewrite each small partition in a single task, and range-partition large ones to the target file size."""
        groups = _group_fragments(pieces, lambda piece: piece.partition)
        small = [
            piece
            for group in groups
            if _size(group) < 2 * target_bytes
            for piece in group
        ]
        large = [
            piece
            for group in groups
            if _size(group) >= 2 * target_bytes
            for piece in group
        ]
        sort_keys = [*self.partitions, *self.sorted_by]

        def read_fragments(fragments: list[Fragment]) -> DataFrame:
            return self._settled(self._scan(version, fragments)).select(
                *version.columns, *self.partitions
            )

        output_dfs = []
        if small:
            num_tasks = min(
                len(groups), int(self.spark.conf.get("spark.sql.shuffle.partitions"))
            )
            output_dfs.append(
                read_fragments(small).repartition(num_tasks, *self.partitions)
            )
        if large:
            tiebreaker = xxhash64(*version.columns)
            output_dfs.append(
                read_fragments(large).repartitionByRange(
                    _size(large) // target_bytes, *sort_keys, tiebreaker
                )
            )
        levels = {
            group[0].partition: 1 + max(piece.level for piece in group)
            for group in groups
        }
        written = (
            self._write_files(df.sortWithinPartitions(sort_keys) if sort_keys else df)
            for df in output_dfs
        )
        return Compaction(
            self,
            pieces,
            [
                replace(piece, level=levels[piece.partition])
                for piece in chain(*written)
            ],
        )

    def _is_plain_parquet(self) -> bool:
        return files.glob_exists(self.spark, f"{self.path}/[^._]*") or files.is_file(
            self.spark, self.path
        )

    @cached_property
    def _empty(self) -> DataFrame:
        return _empty_dataframe(self.spark, self.schema)


@dataclass(frozen=True)
class Compaction:
    """A rewrite of the input fragments ``before`` into the output fragments ``after``."""

    table: Table
    before: Sequence[Fragment]
    after: Sequence[Fragment]

    def commit(self) -> None:
        """Commit the compaction, preserving any concurrent appends."""
        if self.before:
            self.table._swap(self.before, self.after, {}, {})
        file_counts = (
            sum(piece.files for piece in pieces) for pieces in (self.before, self.after)
        )
        log.info("compacted %d files into %d in %s", *file_counts, self.table.path)


class EpochTable(Table):
    """An append-only streaming sink with idempotent writes.

    After a failure, Spark replays a micro-batch with the same epoch ID, so the replay overwrites the earlier attempt.
    """

    def write_epoch(self, rows: DataFrame, epoch: int, **marks) -> None:
        self._require_same_layout()
        stored = self._stored_form(rows)
        new_fragments = self._write(stored)
        marks |= {
            "epoch": epoch,
            "epoch_write": new_fragments[0].write if new_fragments else None,
        }
        self._swap(
            _fragments_for_epoch(self.version(), epoch),
            new_fragments,
            dict(stored.dtypes),
            marks,
        )
        self.tidy()

    def read_epoch(self, epoch: int) -> DataFrame:
        """Read the rows written by ``epoch``, which must be the latest micro-batch."""
        version = self.version()
        return self._rows(version, _fragments_for_epoch(version, epoch))

    def read_before(
        self, epoch: int, partition_filter: PartitionFilter | None = None
    ) -> DataFrame:
        """Read the table as of the start of the current micro-batch, excluding rows from an earlier attempt at it."""
        version = self.version()
        return self._rows(version, self._before(version, epoch, partition_filter))

    def _before(
        self,
        version: Version,
        epoch: int,
        partition_filter: PartitionFilter | None = None,
    ) -> list[Fragment]:
        epoch_fragments = _fragments_for_epoch(version, epoch)
        return [
            piece
            for piece in version.pieces_in(partition_filter)
            if piece not in epoch_fragments
        ]


class KeyedTable(Table):
    """A merge-on-read table with one row per key. Upserts append; reads and compaction drop superseded rows."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        partitioning: Partitioning,
    ):
        super().__init__(spark, path, schema, [partitioning])
        self.key = self.sorted_by = list(key)
        self.partitioning = partitioning

    def upsert(self, rows: DataFrame, **marks) -> None:
        """Insert ``rows``, replacing existing rows with the same key. The input must be unique by key."""
        self.append(rows, **marks)
        self.tidy()

    def merge(
        self, rows: DataFrame, combine: Callable[[DataFrame, DataFrame], DataFrame]
    ) -> None:
        """Overwrite the affected partitions with ``combine(existing, rows)``, or just write ``rows`` to a new table."""
        if not self.exists():
            self.append(rows)
            return
        with step_scratch(self.spark):
            incoming = materialize(rows, self.spark)
            is_affected = self.partitioning.touched_by(incoming)
            self.replace_partitions(
                is_affected, combine(self.read(is_affected), incoming)
            )

    def _rows(self, version: Version, pieces: Collection[Fragment]) -> DataFrame:
        """Read and deduplicate by key. Single-fragment partitions are already unique, so they skip the shuffle."""
        groups = _group_fragments(pieces, lambda piece: piece.partition)
        unique_df = super()._rows(
            version, [group[0] for group in groups if len(group) == 1]
        )
        to_merge = [piece for group in groups if len(group) > 1 for piece in group]
        return (
            unique_df.union(
                self._settled(self._scan(version, to_merge)).select(self.columns)
            )
            if to_merge
            else unique_df
        )

    def _stored_form(self, rows: DataFrame) -> DataFrame:
        return rows.selectExpr(
            *self.columns, f"{self.version().number}L AS written_after"
        )

    def _settled(self, stored: DataFrame) -> DataFrame:
        row_number_expr = f"row_number() OVER (PARTITION BY {', '.join(self.key)} ORDER BY written_after DESC) AS _age"
        return stored.selectExpr("*", row_number_expr).filter("_age = 1").drop("_age")

    def _small_pieces(self, version: Version, target_bytes: int) -> list[Fragment]:
        """Return all fragments, since superseded rows in large ones would otherwise never be removed."""
        return list(version.pieces)


def _fragments_for_epoch(version: Version, epoch: int) -> list[Fragment]:
    is_latest_epoch = version.marks.get("epoch") == epoch
    return [
        piece
        for piece in version.pieces
        if is_latest_epoch and piece.write == version.marks["epoch_write"]
    ]


def _group_fragments(
    pieces: Iterable[Fragment], key: Callable[[Fragment], object]
) -> list[list[Fragment]]:
    groups = defaultdict(list)
    for piece in pieces:
        groups[key(piece)].append(piece)
    return list(groups.values())


def _size(pieces: Iterable[Fragment]) -> int:
    return sum(piece.size for piece in pieces)


def _empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    return spark.sql(
        f"SELECT inline(CAST(NULL AS ARRAY<STRUCT<{schema}>>)) WHERE false"
    )
