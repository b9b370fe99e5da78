"""An exact Jaccard similarity join using prefix filtering (Xiao et al., 2008).

Each set's members are sorted by ascending frequency. Two sets with a large overlap must share a member in their
prefixes, so only prefixes are used to generate candidate pairs. A member found in nearly every set sorts last and
generates no candidates, whereas with MinHash it would put a fixed fraction of all sets into one bucket.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, greatest, least, lit, struct

from cartlake.operators.ranking import with_row_number
from cartlake.operators.skew import HotKeys, tiled_join
from cartlake.scratch import materialize


def jaccard_self_join(
    memberships: DataFrame, threshold: Fraction, min_size: int = 1
) -> DataFrame:
    """Given ``set_id, member`` rows, return ``a, b, similarity`` for all pairs ``a < b`` that meet the threshold."""
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1.")
    memberships = materialize(memberships.select("set_id", "member").distinct())
    hot_set_ids = HotKeys.find(memberships, ["set_id"])
    set_sizes = (
        memberships.groupBy("set_id")
        .agg(F.count("*").alias("size"))
        .filter(col("size") >= min_size)
    )
    member_frequencies = memberships.groupBy("member").agg(
        F.count("*").alias("member_sets")
    )
    enriched_df = HotKeys.find(memberships, ["member"]).join(
        memberships, member_frequencies, ["member"]
    )
    enriched_df = materialize(hot_set_ids.join(enriched_df, set_sizes, ["set_id"]))

    candidates = _candidates(
        with_row_number(enriched_df, ["member_sets", "member"], ["set_id"]), threshold
    )
    overlaps = (
        hot_set_ids.join(
            memberships.withColumnRenamed("set_id", "small"), candidates, ["small"]
        )
        .join(
            memberships.withColumnRenamed("set_id", "large"),
            ["large", "member"],
            "left_semi",
        )
        .groupBy(*candidates.columns)
        .agg(F.count("*").alias("overlap"))
    )
    return overlaps.filter(
        col("overlap") >= _needed_overlap(col("both_sizes"), threshold)
    ).select(
        least("small", "large").alias("a"),
        greatest("small", "large").alias("b"),
        (col("overlap") / (col("both_sizes") - col("overlap"))).alias("similarity"),
    )


def _candidates(ranked_df: DataFrame, threshold: Fraction) -> DataFrame:
    """Return ``small, large, both_sizes`` for every pair of sets that could still meet the threshold."""
    size = col("size")
    # A set needs a larger overlap when it is the smaller of a pair, so it can use a shorter prefix on that side.
    suffix_lengths = {
        "small": _needed_overlap(2 * size, threshold) - 1,
        "large": _ceil_fraction(size, threshold) - 1,
    }
    prefixes = materialize(
        ranked_df.filter(
            (col("position") <= size - suffix_lengths["large"])
            & (col("member_sets") > 1)
        )
    )
    small_prefixes, large_prefixes = (
        prefixes.filter(col("position") <= size - suffix_length).select(
            "member",
            struct("size", "set_id", (size - col("position")).alias("later")).alias(
                side
            ),
        )
        for side, suffix_length in suffix_lengths.items()
    )
    is_ordered_pair = struct("small.size", "small.set_id") < struct(
        "large.size", "large.set_id"
    )
    passes_size_filter = col("small.size") >= _ceil_fraction(
        col("large.size"), threshold
    )
    return (
        tiled_join(
            small_prefixes,
            large_prefixes,
            "member",
            is_ordered_pair & passes_size_filter,
        )
        .groupBy(
            col("small.set_id").alias("small"),
            col("large.set_id").alias("large"),
            (col("small.size") + col("large.size")).alias("both_sizes"),
        )
        # Positional filter: the overlap after the last match is bounded by the set with fewer remaining members.
        .agg(
            F.count("*").alias("matches"),
            F.min(least("small.later", "large.later")).alias("later"),
        )
        .filter(
            col("matches") + col("later")
            >= _needed_overlap(col("both_sizes"), threshold)
        )
        .select("small", "large", "both_sizes")
    )


def _needed_overlap(combined_size: Column, threshold: Fraction) -> Column:
    return _ceil_fraction(combined_size, threshold / (1 + threshold))


def _ceil_fraction(count: Column, fraction: Fraction) -> Column:
    """Compute ``ceil(count * fraction)`` with integers to avoid floating-point error exactly at the threshold."""
    return call_function(
        "div",
        count * fraction.numerator + (fraction.denominator - 1),
        lit(fraction.denominator),
    )
