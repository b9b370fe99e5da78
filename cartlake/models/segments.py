"""User segmentation with k-means on view, add and purchase counts."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_position, col, count, lit, log1p

from cartlake.functions.amounts import stage_counts
from cartlake.functions.event_types import FUNNEL_STAGES
from cartlake.operators.events import filter_not_null
from cartlake.scratch import materialize


def segment_users(events: DataFrame, num_segments: int = 5, seed: int = 0) -> DataFrame:
    """Return each user's funnel stage counts and ``segment``, numbered from 0 for the least active.

    Counts are log-scaled. Most users share their three counts with many others, so the model is fitted on the
    distinct combinations, weighted by user count, which is an equivalent problem with far fewer rows.
    """
    users = materialize(
        filter_not_null(events, "user_id").groupBy("user_id").agg(*stage_counts())
    )
    combinations = materialize(
        users.groupBy(*FUNNEL_STAGES)
        .agg(count("*").alias("users"))
        .sortWithinPartitions(*FUNNEL_STAGES)
    )
    num_segments = min(num_segments, combinations.count())
    if num_segments < 2:
        return users.withColumn("segment", lit(0))
    features = array_to_vector(array(*(log1p(stage) for stage in FUNNEL_STAGES)))
    estimator = KMeans(k=num_segments, weightCol="users", maxIter=100, seed=seed)
    model = estimator.fit(combinations.withColumn("features", features))

    activity = [centre.sum() for centre in model.clusterCenters()]
    clusters_by_activity = sorted(range(len(activity)), key=activity.__getitem__)
    segment = (array_position(lit(clusters_by_activity), col("prediction")) - 1).cast(
        "int"
    )
    return model.transform(users.withColumn("features", features)).select(
        *users.columns, segment.alias("segment")
    )
