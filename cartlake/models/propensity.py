"""Predict each user's purchase probability with logistic regression on their recent behaviour."""

from datetime import datetime, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    exp,
    least,
    lit,
    log1p,
    sqrt,
    struct,
    when,
)

from cartlake.functions.event_types import is_purchase, is_stage
from cartlake.functions.times import (
    WEEK,
    TimeRange,
    timestamp_literal,
    to_micros,
    micros_between,
)
from cartlake.operators.events import filter_not_null
from cartlake.scratch import materialize


def predict_purchase_propensity(
    events: DataFrame, cutoff: datetime, horizon: timedelta = WEEK
) -> DataFrame:
    """Predict the ``probability`` of a purchase within the horizon for each user seen before the cutoff.

    To avoid data leakage, the model is trained on a snapshot taken one horizon earlier, so its features and labels
    use only events before the cutoff. The actual outcome, ``bought``, is returned for evaluation only.
    """
    user_snapshots = materialize(
        filter_not_null(events, "user_id")
        .groupBy("user_id")
        .agg(
            _features_and_label(cutoff - horizon, horizon).alias("then"),
            _features_and_label(cutoff, horizon).alias("now"),
        )
    )
    training_set, scoring_set = (
        user_snapshots.select("user_id", f"{snapshot}.*")
        .filter(col("earlier_events") > 0)
        .withColumn("features", array_to_vector(col("features")))
        for snapshot in ("then", "now")
    )
    num_examples, num_buyers = training_set.agg(count("*"), count_if("bought")).first()
    if 0 < num_buyers < num_examples:
        estimator = LogisticRegression(regParam=0.01, probabilityCol="chances")
        model = estimator.fit(
            training_set.withColumn("label", col("bought").cast("double"))
        )
        scored = model.transform(scoring_set).withColumn(
            "probability", vector_to_array(col("chances"))[1]
        )
    else:
        scored = scoring_set.withColumn(
            "probability", lit((num_buyers + 1) / (num_examples + 2))
        )
    return scored.select("user_id", "earlier_events", "bought", "probability")


def _features_and_label(cutoff: datetime, horizon: timedelta) -> Column:
    """Build an aggregate of a user's features at the cutoff and whether they bought in the following horizon.

    Counts decay exponentially with event age. Raw counts would grow with the length of the history, and so be
    larger at scoring time than at training time.
    """
    is_before_cutoff = col("event_time") < timestamp_literal(cutoff)
    age = when(
        is_before_cutoff,
        micros_between("event_time", timestamp_literal(cutoff)) / to_micros(horizon),
    )

    def log_decayed_count(condition: Column, decay_horizons: float) -> Column:
        return log1p(
            F.sum(
                when(
                    is_before_cutoff & condition, exp(-age / decay_horizons)
                ).otherwise(0.0)
            )
        )

    features = array(
        log_decayed_count(lit(True), 1),
        log_decayed_count(is_stage("adds"), 1),
        log_decayed_count(is_purchase(), 2),
        sqrt(least(F.min(age), lit(2.0))),
    )
    orders_in_horizon = count_if(
        is_purchase() & TimeRange(cutoff, cutoff + horizon).contains("event_time")
    )
    return struct(
        count_if(is_before_cutoff).alias("earlier_events"),
        features.alias("features"),
        (orders_in_horizon > 0).alias("bought"),
    )
