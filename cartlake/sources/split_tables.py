"""Related tables, such as valid and quarantined rows, that are written in one pass and overwritten together."""

from pyspark.sql import DataFrame, SparkSession

from cartlake import files
from cartlake.sources.batch_folders import empty_dataframe


def write_split(df: DataFrame, path: str, *partition_by: str) -> None:
    """Write each row to the table named in its ``destination`` column."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy("destination", *partition_by).parquet(path)


def read_split(
    spark: SparkSession, path: str, destination: str, schema: str
) -> DataFrame:
    """Read one destination's Parquet directory. A destination with no rows has no directory and reads as empty."""
    table_path = f"{path}/destination={destination}"
    if files.exists(spark, path) and not files.exists(spark, table_path):
        return empty_dataframe(spark, schema)
    return spark.read.schema(schema).parquet(table_path)
