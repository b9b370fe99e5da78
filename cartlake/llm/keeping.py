"""Filter documents using the keep/drop decisions from deduplication."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_and, bool_or, col

from cartlake.llm.storage import materialize
from cartlake.llm.tasks import row_identity, unique_column_name


def filter_kept_rows(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` marked as kept in ``decisions``, which has one ``identity, kept`` per input row.

    Only identities with at least one dropped row are joined. They are materialized first so that Spark knows their
    size and can broadcast a small table or split the skewed partitions of a large one.
    """
    join_key = unique_column_name(docs, "identity")
    keys_with_drops = materialize(
        decisions.groupBy(col("identity").alias(join_key))
        .agg(bool_or("kept").alias("one_stays"), bool_and("kept").alias("all_stay"))
        .filter(~col("all_stay"))
    )
    keyed_docs = docs.withColumn(join_key, row_identity())
    kept_docs = keyed_docs.join(keys_with_drops.select(join_key), join_key, "left_anti")
    duplicate_keys = keys_with_drops.filter("one_stays").select(join_key)
    if not duplicate_keys.isEmpty():
        kept_docs = kept_docs.union(
            keyed_docs.join(duplicate_keys, join_key, "left_semi").dropDuplicates(
                [join_key]
            )
        )
    return kept_docs.drop(join_key)
