"""Versioned manifests that track which data folders belong to a table.

Data files are immutable. Each write creates a new folder, which becomes visible once a new table version references it.
Readers therefore always see a consistent snapshot, even if a writer is killed partway through.
"""

import json
from collections.abc import Callable
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import SparkSession

from pricetide.sources import files
from pricetide.sources.scratch import (
    new_owned_path,
    rename_owned_folder,
    remove_if_owned,
)

# Partition pruning predicate: takes a partition's values and returns whether to include it.
PartitionFilter = Callable[..., bool]

DATA = "_data"
_MANIFEST_FILE = "version.json"
# A writer only detects a commit conflict if the competing version still exists, so recent versions must be retained.
_MAX_RETAINED_VERSIONS = 100


@dataclass(frozen=True)
class Fragment:
    """The files one write added to one partition. ``level`` is the number of times its rows have been compacted."""

    folder: str
    files: int
    size: int
    level: int = 0

    @property
    def write(self) -> str:
        return self.folder.partition("/")[0]

    @property
    def partition(self) -> tuple[int, ...]:
        return tuple(
            int(segment.partition("=")[2]) for segment in self.folder.split("/")[1:]
        )


@dataclass(frozen=True)
class Version:
    """A table manifest. ``columns`` maps names to types; ``marks`` holds writer metadata, such as progress."""

    number: int = 0
    columns: dict[str, str] = field(default_factory=dict)
    partitions: list[str] = field(default_factory=list)
    pieces: tuple[Fragment, ...] = ()
    marks: dict = field(default_factory=dict)

    @property
    def next_write(self) -> str:
        """The folder name prefix for writes based on this version."""
        return f"write=after{self.number}"

    def pieces_in(self, partition_filter: PartitionFilter | None) -> list[Fragment]:
        return [
            fragment
            for fragment in self.pieces
            if partition_filter is None or partition_filter(*fragment.partition)
        ]


def to_schema_ddl(columns: dict[str, str]) -> str:
    """Format column names and types as a DDL schema string."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())


def current_version(spark: SparkSession, table: str) -> Version:
    """Return the latest version, or version 0 if the table has never been written."""
    latest_path = files.last_glob_match(spark, f"{table}/_versions/[0-9]*")
    if latest_path is None:
        return Version()
    manifest = json.loads(files.read_text(spark, f"{latest_path}/{_MANIFEST_FILE}"))
    return Version(
        **manifest
        | {"pieces": tuple(Fragment(**fragment) for fragment in manifest["pieces"])}
    )


def publish(
    spark: SparkSession, table: str, change: Callable[[Version], Version]
) -> Version:
    """Apply ``change`` to the current version and commit the result. On conflict, retry against the latest version.

    A version is committed by renaming its folder into place, which only one concurrent writer can do successfully.
    """
    while True:
        base_version = current_version(spark, table)
        new_version = replace(change(base_version), number=base_version.number + 1)
        staging_path = new_owned_path(f"{table}/_versions", "_draft")
        version_path = _version_folder(table, new_version.number)
        files.write_text(
            spark, f"{staging_path}/{_MANIFEST_FILE}", json.dumps(asdict(new_version))
        )
        if rename_owned_folder(spark, staging_path, version_path):
            remove_if_owned(
                spark,
                _version_folder(table, new_version.number - _MAX_RETAINED_VERSIONS),
            )
            return new_version
        remove_if_owned(spark, staging_path)
        if not files.glob_exists(spark, version_path):
            raise OSError(f"could not create {version_path}")


def list_uncommitted_writes(spark: SparkSession, table: str) -> list[str]:
    """List write folders created since the last commit. Their jobs were killed or are still running."""
    pattern = f"{table}/{DATA}/{current_version(spark, table).next_write}-*"
    return [entry.path for entry in files.glob_status(spark, pattern)]


def list_unreferenced_folders(spark: SparkSession, table: str) -> list[str]:
    """List data folders the current version does not reference: aborted, in-progress or superseded writes."""
    version = current_version(spark, table)
    data_path = f"{table}/{DATA}"
    active_writes = {fragment.write for fragment in version.pieces}
    referenced = {fragment.folder for fragment in version.pieces}
    unreferenced = [
        name
        for name in files.list_folder(spark, data_path)
        if name not in active_writes
    ]
    depth = 1 + len(version.partitions)
    folder_parts = (
        entry.path.split("/")[-depth:]
        for entry in files.glob_status(spark, data_path + "/*=*" * depth)
    )
    unreferenced += [
        "/".join(parts)
        for parts in folder_parts
        if parts[0] in active_writes and "/".join(parts) not in referenced
    ]
    return [f"{data_path}/{folder}" for folder in sorted(unreferenced)]


def list_old_versions(spark: SparkSession, table: str) -> list[str]:
    """List the folders of all versions except the current one."""
    return [
        f"{table}/_versions/{name}"
        for name in files.list_folder(spark, f"{table}/_versions")[:-1]
    ]


def _version_folder(table: str, version_number: int) -> str:
    return f"{table}/_versions/{version_number:012d}"
