"""Base class for materialized views maintained by streaming jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from cartlake.sources.keyed_table import KeyedTable
from cartlake.streaming.consumer import Consumer, StreamJob


class LiveView(ABC):
    """A materialized table and the streaming job that maintains it.

    Late events are never dropped: the result is independent of arrival order, batch boundaries and restarts. A
    view's directory and its consumer's checkpoint are coupled and must be reset together.
    """

    table: KeyedTable

    @abstractmethod
    def job(self, consumer: Consumer) -> StreamJob:
        """Create the job that merges the consumer's records into the table."""

    def read(self) -> DataFrame:
        """Return the current result. Revenue is stored at exact precision and cast to double on read."""
        df = self.table.read()
        return (
            df.withColumn("revenue", col("revenue").cast("double"))
            if "revenue" in df.columns
            else df
        )
