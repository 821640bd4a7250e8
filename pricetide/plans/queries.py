"""End-to-end jobs that run on a directory of input tables. Each builds in its own namespace in scratch storage."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from pricetide.functions import aliased_columns
from pricetide.functions.clock import TimestampLike, month_of
from pricetide.operators.joins import union_tables
from pricetide.plans.flow import run_flow
from pricetide.quality.suite import build_warehouse_checks
from pricetide.sources.archive import EXPORTED_AT, SECOND_LOAD, Archive
from pricetide.sources.scratch import materialize, scratch_path
from pricetide.sources.topics import open_topic
from pricetide.streaming.consumer import Consumer
