"""Intermediate tables in the cluster's shared checkpoint directory.

Results that a job reads more than once are materialized there as Parquet. Unlike caching, this survives executor
loss, truncates the lineage of iterative jobs, and gives the planner accurate size statistics. Each temporary
directory has a unique random name and is deleted by the application that created it.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from cartlake import files

_scoped_temp_dirs: ContextVar[list[str] | None] = ContextVar(
    "made_in_scope", default=None
)


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a single-machine session may leave it unset."""
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="cartlake-"))
    return spark.sparkContext.getCheckpointDir()


def create_temp_dir(spark: SparkSession, label: str) -> str:
    """Create an empty directory that is deleted when the enclosing `scope` exits, or on shutdown if there is none."""
    temp_dir = f"{get_scratch_root(spark)}/cartlake-{label}-{uuid.uuid4().hex}"
    fs, hadoop_path = files.resolve_hadoop_path(spark, temp_dir)
    fs.mkdirs(hadoop_path)
    scoped_dirs = _scoped_temp_dirs.get()
    if scoped_dirs is None:
        fs.deleteOnExit(hadoop_path)
    else:
        scoped_dirs.append(temp_dir)
    return temp_dir


@contextmanager
def scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the temporary directories created in the block. Required for long-running applications."""
    scoped_dirs: list[str] = []
    token = _scoped_temp_dirs.set(scoped_dirs)
    try:
        yield
    finally:
        _scoped_temp_dirs.reset(token)
        for temp_dir in scoped_dirs:
            _remove_temp_dir(spark, temp_dir)


def materialize(rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Eagerly write ``rows`` to a scratch table and return a DataFrame that reads from it."""
    return _store(rows, create_temp_dir(rows.sparkSession, "table"), partition_by)


class IterationState:
    """State of an iterative job. Materializes each version, then deletes the previous one."""

    def __init__(self) -> None:
        self._folder: str | None = None

    def advance(self, rows: DataFrame) -> DataFrame:
        return self.advance_by(rows.sparkSession, lambda: rows)

    def advance_by(
        self, spark: SparkSession, step: Callable[[], DataFrame]
    ) -> DataFrame:
        """Materialize the result of ``step`` as the next state, then delete any scratch tables the step created."""
        previous_dir, self._folder = self._folder, create_temp_dir(spark, "state")
        with scope(spark):
            materialized_df = _store(step(), self._folder)
        if previous_dir:
            _remove_temp_dir(spark, previous_dir)
        return materialized_df


def _store(rows: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    rows.write.mode("append").partitionBy(*partition_by).parquet(path)
    materialized_df = rows.sparkSession.read.schema(rows.schema).parquet(path)
    return materialized_df.select(*rows.columns) if partition_by else materialized_df


def _remove_temp_dir(spark: SparkSession, temp_dir: str) -> None:
    """Recursively delete a directory. Only pass paths returned by `create_temp_dir`."""
    fs, hadoop_path = files.resolve_hadoop_path(spark, temp_dir)
    fs.delete(hadoop_path, True)
