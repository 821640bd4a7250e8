"""The two landing tables, written by the consumer and used to build the warehouse."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from pricetide import schemas
from pricetide.functions import is_one_of
from pricetide.functions.clock import date_key, hour_key
from pricetide.sources.partitions import Partitioning, partition_by_batch
from pricetide.sources.tables import EpochTable, KeyedTable

LANDING_DAY = Partitioning("landing_day", date_key("consumed_at"))

# Data skipping with Parquet statistics works for integers, but not for TIMESTAMP_NTZ.
_SCRAPE_HOUR = f"coalesce({hour_key('scraped_at')}, 0)"


class RawTable(EpochTable):
    """Raw price messages, partitioned by ingestion date."""

    sorted_by = ("batch_id",)

    def __init__(
        self, spark: SparkSession, path: str, schema: str = schemas.RAW_EVENTS
    ):
        super().__init__(spark, path, schema, [LANDING_DAY])

    def scraped_alongside(self, rows: DataFrame, before_epoch: int) -> DataFrame:
        """Return rows from earlier epochs that share a scrape hour with ``rows``, regardless of ingestion time."""
        version = self.version()
        scrape_hours = (
            rows.selectExpr(f"collect_set({_SCRAPE_HOUR})").first()[0]
            if version.pieces
            else []
        )
        prior_rows = self._scan(version, self._before(version, before_epoch))
        return prior_rows.filter(is_one_of("scrape_hour", scrape_hours)).select(
            self.columns
        )

    def _stored_form(self, rows: DataFrame) -> DataFrame:
        return rows.selectExpr(*self.columns, f"{_SCRAPE_HOUR} AS scrape_hour")


class BatchControl(KeyedTable):
    """Control table with one row per batch whose end marker has been ingested."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(
            spark, path, schemas.BATCH_CONTROL, ["batch_id"], partition_by_batch(spark)
        )

    def read_news(
        self, batches: DataFrame, seen_folders: Collection[str]
    ) -> tuple[DataFrame, list[str]]:
        """Return the rows of partitions with any of ``batches`` or an unseen folder, and the updated seen folders."""
        if not self.exists():
            raise FileNotFoundError(f"there is no table at {self.path}")
        version = self.version()
        if version.partitions != list(self.partitions):
            return self.read(), []
        changed_periods = {
            piece.partition[0]
            for piece in version.pieces
            if piece.folder not in seen_folders
        }
        is_affected = self.partitioning.touched_by(
            batches.select("batch_id").distinct()
        )
        control_rows = self.read(
            lambda period: period in changed_periods or is_affected(period)
        )
        return control_rows, [piece.folder for piece in version.pieces]
