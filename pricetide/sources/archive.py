"""An archive exported from a running deployment, with one Parquet file or folder per input table."""

from pyspark.sql import DataFrame, SparkSession

from pricetide import schemas
from pricetide.functions.clock import TimestampLike, timestamp_literal
from pricetide.sources.landing import BatchControl, RawTable
from pricetide.sources.tables import Table
from pricetide.sources.topics import FolderTopic

# Default cutoff for queries that load an archive in two steps.
SECOND_LOAD = "2026-05-15"
# Default as-of date for checks that run against an archive.
EXPORTED_AT = "2026-06-20"


class Archive:
    """Exposes the input tables as DataFrames. A missing table raises an error instead of reading as empty."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    @property
    def raw_events(self) -> DataFrame:
        """Ingested price messages."""
        return _read_required_table(self.raw_table)

    def raw_before(self, cutoff: TimestampLike) -> DataFrame:
        """Return the raw events ingested before ``cutoff``."""
        return self.raw_events.filter(f"consumed_at < {timestamp_literal(cutoff)}")

    def raw_since(self, cutoff: TimestampLike) -> DataFrame:
        """Return the raw events ingested at or after ``cutoff``."""
        return self.raw_events.filter(f"consumed_at >= {timestamp_literal(cutoff)}")

    @property
    def raw_table(self) -> RawTable:
        return RawTable(self.spark, self._path("raw_price_events"))

    @property
    def corrections(self) -> DataFrame:
        """Corrected versions of raw rows, mostly manual edits."""
        return self._read("raw_price_corrections", schemas.CORRECTIONS)

    @property
    def batch_control(self) -> DataFrame:
        """Batches whose end marker has been ingested."""
        return _read_required_table(self.control_table)

    @property
    def control_table(self) -> BatchControl:
        return BatchControl(self.spark, self._path("batch_control"))

    @property
    def scrape_runs(self) -> DataFrame:
        """The scheduler's log of scrape attempts."""
        return self._read("scrape_runs", schemas.SCRAPE_RUNS)

    @property
    def messages(self) -> DataFrame:
        """The topic's unconsumed messages as a batch DataFrame."""
        return self._read("price_messages", schemas.MESSAGES)

    @property
    def topic(self) -> FolderTopic:
        """The topic's unconsumed messages as a streaming source."""
        return FolderTopic(self.spark, self._path("price_messages"))

    @property
    def search_responses(self) -> DataFrame:
        """Keyword search responses that have not been published yet."""
        return self._read("search_responses", schemas.SEARCH_RESPONSES)

    @property
    def marketplaces(self) -> DataFrame:
        """Lookup table mapping each known host to its platform."""
        return self._read("marketplaces", schemas.MARKETPLACES)

    def _path(self, table_name: str) -> str:
        return f"{self.folder}/{table_name}.parquet"

    def _read(self, table_name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self._path(table_name))


def _read_required_table(table: Table) -> DataFrame:
    if not table.exists():
        raise FileNotFoundError(f"there is no table at {table.path}")
    return table.read()
