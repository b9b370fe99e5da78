"""Run vectorized code over documents inside Spark tasks, in size-bounded chunks of text."""

import gc
import os
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import lru_cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    explode,
    lit,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cartlake.llm.arrays import lengths_to_offsets

# Small enough for the arrays built from one chunk to fit in the CPU cache.
CHUNK_BYTES = 1 << 19
# Spark defaults to 64 MB batches, and the JVM and the Python worker each hold several copies of a batch.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = "4m"
IDENTITY_FIELD = "identity struct<doc_id: long, text_hash: long>"

# Takes the chunks of one partition and yields the columns of each output batch in schema order.
type Task = Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence]]

_worker_caches = []


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit("")).alias("text")


def to_utf8_bytes(chunk: pa.RecordBatch) -> list[bytes]:
    """Return a chunk's texts as raw UTF-8 bytes."""
    return chunk["text"].cast(pa.large_binary()).to_pylist()


def stateless_task(function: Callable[[pa.RecordBatch], Sequence]) -> Task:
    """Create a task that applies ``function`` to each chunk independently."""
    return partial(map, function)


def kept_on_worker(function: Callable) -> Callable:
    """Cache the function's last result across tasks, until the worker runs a different kind of task."""
    _worker_caches.append(lru_cache(maxsize=1)(function))
    return _worker_caches[-1]


def annotate(
    docs: DataFrame,
    task: Task,
    schema: str,
    inputs: Sequence[Column] = (),
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add the columns that ``task`` computes for each row, replacing existing columns with the same names.

    Only ``inputs`` (the text by default) are sent to Python. All other columns stay in the JVM and can be pruned.
    """
    _configure_session(docs.sparkSession)
    result_type = StructType.fromDDL(schema)
    run = partial(_run_task, task, to_arrow_schema(result_type), chunk_bytes)

    @arrow_udf(result_type)
    def annotation(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            result.to_struct_array()
            for result in run(map(pa.RecordBatch.from_struct_array, batches))
        )

    # Wrap the UDF in explode so it runs once; otherwise pushing down a filter on its result would duplicate the call.
    result_column = unique_column_name(docs, "result")
    annotated = docs.withColumn(
        result_column,
        explode(array(annotation(struct(*(inputs or [text_or_empty()]))))),
    )
    return annotated.withColumns(
        {name: col(result_column)[name] for name in result_type.names}
    ).drop(result_column)


def map_chunks(
    df: DataFrame, task: Task, schema: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Apply ``task`` to each partition, producing any number of rows. The first input column must be the text."""
    _configure_session(df.sparkSession)
    return df.mapInArrow(
        partial(
            _run_task, task, to_arrow_schema(StructType.fromDDL(schema)), chunk_bytes
        ),
        schema,
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def row_identity() -> Column:
    """Return a join key that distinguishes rows even with null or duplicate ids. Only duplicate rows share a key."""
    return struct(
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64(text_or_empty()).alias("text_hash"),
    )


def _run_task(
    task: Task, schema: pa.Schema, chunk_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    _switch_worker_caches(str(schema))
    for columns in task(_split_batches(batches, chunk_bytes)):
        yield pa.record_batch(list(columns), schema=schema)


@lru_cache(maxsize=1)
def _switch_worker_caches(kind_of_task: str) -> None:
    """Clear caches when the kind of task changes. Workers outlive jobs, so stale caches would keep holding memory."""
    for cache in _worker_caches:
        cache.cache_clear()
    gc.collect()
    pa.default_memory_pool().release_unused()


def _split_batches(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks at row boundaries, based on the size of the first column."""
    for batch in batches:
        first_column = batch.column(0)
        sizes = (
            pc.list_value_length(first_column)
            if pa.types.is_list(first_column.type)
            else pc.binary_length(first_column)
        )
        chunk_ids = (
            lengths_to_offsets(sizes.fill_null(0).to_numpy())[:-1] // chunk_bytes
        )
        starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
        for start, stop in zip(starts, [*starts[1:], batch.num_rows]):
            yield batch.slice(start, stop - start)


def _configure_session(spark: SparkSession) -> None:
    """Limit the Arrow batch size unless already configured, and make this package importable by local workers.

    On a cluster the package is installed on the executors or shipped with ``--py-files``.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)
    sc = spark.sparkContext
    root = str(Path(__file__).parents[2])
    python_paths = [
        path for path in sc.environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if sc.master.startswith("local") and root not in python_paths:
        sc.environment["PYTHONPATH"] = os.pathsep.join([*python_paths, root])
