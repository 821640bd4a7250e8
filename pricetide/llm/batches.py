"""Run numpy code in Spark tasks, splitting partitions into chunks that fit in the CPU cache."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHUNK_BYTES = 2**20
# Added to each row's text size so that chunks of empty texts are also bounded.
_ROW_OVERHEAD_BYTES = 256
# Several copies of each batch are held off-heap, so batches are kept small unless the session already sets this key.
_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

Batches = Iterator[pa.RecordBatch]
Columns = Sequence


def map_partitions(
    df: DataFrame, func: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """Wrap ``mapInArrow`` for a function that yields plain lists or arrays, one per column of ``schema``."""
    _limit_arrow_batch_size(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(batches: Batches) -> Batches:
        for columns in func(batches):
            yield pa.record_batch(list(columns), schema=arrow_schema)

    return df.mapInArrow(process_partition, spark_schema)


def map_chunks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``func`` to each chunk from ``iter_chunks``. ``df`` must have a ``text`` column."""
    return map_partitions(
        df, lambda batches: map(func, iter_chunks(batches, chunk_bytes)), schema
    )


def text_score_column(
    spark: SparkSession, score_func: Callable[[pa.Array], np.ndarray]
) -> Column:
    """Score the ``text`` column with ``score_func``, treating null as empty. Other columns stay in the JVM."""
    _limit_arrow_batch_size(spark)

    def score(text: pa.Array) -> pa.Array:
        scores = [
            score_func(chunk["text"])
            for chunk in iter_chunks([pa.record_batch({"text": text})])
        ]
        return pa.array(np.concatenate([np.empty(0), *scores]))

    return arrow_udf(score, "DOUBLE")(expr("coalesce(STRING(text), '')"))


def iter_chunks(batches: Batches, chunk_bytes: int = CHUNK_BYTES) -> Batches:
    """Split batches at row boundaries into non-empty chunks with about ``chunk_bytes`` of ``text``."""
    for batch in filter(len, batches):
        cumulative_bytes = np.cumsum(
            pc.binary_length(batch["text"]).to_numpy() + _ROW_OVERHEAD_BYTES,
            dtype=np.int64,
        )
        split_indices = np.flatnonzero(np.diff(cumulative_bytes // chunk_bytes)) + 1
        for start, end in pairwise([0, *split_indices, len(batch)]):
            yield batch.slice(start, end - start)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array whose row ``i`` holds ``values[offsets[i]:offsets[i + 1]]``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def flatten_list_array(column: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of a numeric list array; the inverse of ``to_list_array``."""
    offsets = column.offsets.to_numpy()
    return column.flatten().to_numpy(), offsets - offsets[0]


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF_KEY, 8 * CHUNK_BYTES)
