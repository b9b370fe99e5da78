"""Exact support counts for itemsets of one, two and three products.

Identical baskets are deduplicated and weighted by their count (``copies``). A small basket's few subsets are
enumerated directly from its row. A large basket, such as a wholesale order, would have millions, so it is exploded
into basket-product rows and counted through joins that prune itemsets that cannot be frequent.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    desc,
    explode,
    greatest,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    posexplode,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from cartlake.operators.running import sum_before, with_running_aggregates
from cartlake.operators.skew import HotKeys, get_shuffle_partitions, tiled_join
from cartlake.scratch import materialize

# A small basket yields at most 28 pairs and 56 triples.
MAX_SMALL_BASKET_SIZE = 8


class Baskets:
    """Frequent itemset mining over a ``products`` column of sorted, non-empty arrays without duplicates or nulls.

    Results hold an itemset's products in columns ``a < b < c`` and its support count in ``baskets``.
    """

    def __init__(self, baskets: DataFrame) -> None:
        # Size is the first field, so basket ids sort by basket size.
        basket_id = struct(
            size("products").alias("size"),
            monotonically_increasing_id().alias("number"),
        )
        distinct_baskets = baskets.groupBy("products").agg(F.count("*").alias("copies"))
        self._all = materialize(distinct_baskets.withColumn("basket", basket_id))
        self._short = self._all.filter(col("basket.size") <= MAX_SMALL_BASKET_SIZE)
        memberships = self._all.select(
            "basket", "copies", explode("products").alias("a")
        )
        self._long_memberships = memberships.filter(
            col("basket.size") > MAX_SMALL_BASKET_SIZE
        )
        self._bestsellers = HotKeys.find(memberships, ["a"])
        self.singles = materialize(_count_itemsets(memberships.drop("basket")))

    def count(self) -> int:
        return self._all.agg(F.sum("copies")).first()[0] or 0

    def pairs(self, min_baskets: int) -> DataFrame:
        """Return frequent pairs as ``a, b, baskets``, with each product's support in ``baskets_a`` and ``baskets_b``.

        Pair generation skips each product's largest basket among the large ones with too few copies to be frequent
        alone, so a single huge basket generates no pairs. A pair's count misses at most one distinct basket: the
        smaller of those skipped for its two products. A frequent pair is therefore still generated from another
        basket, and the skipped basket is then added back to its count.
        """
        memberships = self._long_memberships
        skippable = memberships.filter(col("copies") < min_baskets)
        largest_baskets = materialize(
            skippable.groupBy("a").agg(F.max("basket").alias("longest"))
        )
        frequent_products = self.singles.filter(col("baskets") >= min_baskets)
        left_items = materialize(
            self._with_lookup(
                self._bestsellers.join(
                    memberships, frequent_products, ["a"], "left_semi"
                ),
                largest_baskets,
                "a",
            )
            .filter(~col("basket").eqNullSafe(col("longest_a")))
            .select("basket.number", "a", "copies")
        )
        right_items = left_items.select("number", col("a").alias("b"))
        large_basket_pairs = tiled_join(
            left_items, right_items, "number", col("a") < col("b")
        ).drop("number")
        max_undercount = skippable.agg(coalesce(F.max("copies"), lit(0))).scalar()
        partial_counts = _count_itemsets(
            self._short_subsets("a", "b").unionByName(large_basket_pairs)
        )
        counts = self._with_hidden_added(
            partial_counts.filter(col("baskets") + max_undercount >= min_baskets),
            skippable,
            largest_baskets,
        )
        return self._with_lookup(
            counts.filter(col("baskets") >= min_baskets), self.singles, "a", "b"
        )

    def links(self, min_baskets: int, min_share: Fraction) -> DataFrame:
        """Return a subset of the co-occurrence edges ``a, b`` that preserves the connected components.

        Two products have an edge if they share at least ``min_baskets`` baskets, making up at least ``min_share`` of
        each product's baskets. This gives each product a minimum support, ``needed``. A candidate edge is generated
        from the smallest basket its products share, so a product's largest baskets are skipped while their
        cumulative count is below that minimum (prefix filtering). In a large basket, products whose minimum is met
        by its copies alone form a clique, as do products that appear in the same larger baskets. Each clique is
        represented by a star instead of all its pairs.
        """
        ceil_numerator = col("baskets") * min_share.numerator + (
            min_share.denominator - 1
        )
        min_support = greatest(
            call_function("div", ceil_numerator, lit(min_share.denominator)),
            lit(min_baskets),
        )
        large_basket_counts = self._long_memberships.groupBy("a").agg(
            F.sum("copies").alias("in_long")
        )
        stats_struct = struct(
            "baskets",
            min_support.alias("needed"),
            coalesce("in_long", lit(0)).alias("in_long"),
        )
        product_stats = materialize(
            self.singles.join(large_basket_counts, "a", "left").select(
                "a", stats_struct.alias("product")
            )
        )
        basket_hash = xxhash64("basket.number").cast("decimal(20,0)")
        running_sums = {
            "longer": sum_before(col("copies")),
            "marks_of_longer": sum_before(basket_hash),
        }
        memberships = with_running_aggregates(
            self._long_memberships, ["a"], [desc("basket")], running_sums
        )
        clique_id = when(col("copies") >= col("product_a.needed"), 0).otherwise(
            col("marks_of_longer")
        )
        eligible_items = materialize(
            self._with_lookup(memberships, product_stats, "a")
            .filter(col("longer") + col("copies") >= col("product_a.needed"))
            .select("basket.number", "a", "product_a", clique_id.alias("clique"))
        )
        star_edges, remaining_items = _decompose_cliques(eligible_items)

        min_support = greatest("product_a.needed", "product_b.needed")
        is_feasible_pair = (col("a") != col("b")) & (
            least("product_a.baskets", "product_b.baskets") >= min_support
        )
        right_items = eligible_items.select(
            "number", col("a").alias("b"), col("product_a").alias("product_b")
        )
        large_basket_pairs = tiled_join(
            remaining_items, right_items, "number", is_feasible_pair
        ).select(
            lit(0).alias("copies"),
            least("a", "b").alias("a"),
            greatest("a", "b").alias("b"),
        )
        candidates = materialize(
            self._with_lookup(
                _count_itemsets(
                    self._short_subsets("a", "b").unionByName(large_basket_pairs)
                ),
                product_stats,
                "a",
                "b",
            )
            .filter(
                col("baskets") + least("product_a.in_long", "product_b.in_long")
                >= min_support
            )
            .select("a", "b", (min_support - col("baskets")).alias("lacking"))
        )
        large_basket_items = self._long_memberships.select(
            "basket.number", "copies", "a"
        )
        recounted = (
            self._bestsellers.join(
                large_basket_items, candidates.filter(col("lacking") > 0), ["a"]
            )
            .join(
                large_basket_items.withColumnRenamed("a", "b"),
                ["number", "b"],
                "left_semi",
            )
            .groupBy("a", "b")
            .agg((F.max("lacking") - F.sum("copies")).alias("lacking"))
        )
        return (
            candidates.union(recounted)
            .filter(col("lacking") <= 0)
            .select("a", "b")
            .union(star_edges)
        )

    def triples(self, pairs: DataFrame, min_baskets: int) -> DataFrame:
        """Return frequent triples as ``a, b, c, baskets``, given materialized `pairs` for the same ``min_baskets``.

        In a large basket, a triple is generated only from three frequent pairs. Each pair is directed from its less
        frequent product to its more frequent one, so a bestseller that pairs with everything causes no join fan-out.
        """
        a_is_rarer = col("baskets_a") <= col("baskets_b")
        directed_edges = pairs.select(
            when(a_is_rarer, col("a")).otherwise(col("b")).alias("a"),
            when(a_is_rarer, col("b")).otherwise(col("a")).alias("b"),
        )
        memberships = self._long_memberships.select("basket.number", "copies", "a")
        basket_pairs = materialize(
            self._bestsellers.join(memberships, directed_edges, ["a"]).join(
                memberships.withColumnRenamed("a", "b"), ["number", "b"], "left_semi"
            )
        )
        # A few pairs can fan out into many triples, so use all shuffle partitions regardless of input size.
        basket_pairs = basket_pairs.repartition(
            get_shuffle_partitions(basket_pairs), "number", "a"
        )
        sorted_products = sort_array(array("a", "b", "c"))
        large_basket_triples = (
            self._bestsellers.join(basket_pairs, directed_edges.toDF("b", "c"), ["b"])
            .join(
                basket_pairs.withColumnRenamed("b", "c"),
                ["number", "a", "c"],
                "left_semi",
            )
            .select(
                "copies",
                *(
                    sorted_products[index].alias(column)
                    for index, column in enumerate("abc")
                ),
            )
        )
        counts = _count_itemsets(
            self._short_subsets("a", "b", "c").unionByName(large_basket_triples)
        )
        return counts.filter(col("baskets") >= min_baskets)

    def _short_subsets(self, *columns: str) -> DataFrame:
        subsets = self._short.select("copies", col("products").alias("rest"))
        for column in columns:
            subsets = subsets.select("*", posexplode("rest").alias("index", column))
            subsets = subsets.withColumn(
                "rest", F.slice("rest", col("index") + 2, MAX_SMALL_BASKET_SIZE)
            ).drop("index")
        return subsets.drop("rest")

    def _with_hidden_added(
        self,
        partial_counts: DataFrame,
        skippable: DataFrame,
        largest_baskets: DataFrame,
    ) -> DataFrame:
        """Add each pair's skipped basket to its count if that basket contains both products.

        The basket is known to contain one of them, so only the other is looked up.
        """
        largest_a = col("longest_a")
        largest_b = col("longest_b")
        join_key = coalesce(
            when(largest_a <= largest_b, _membership_struct(largest_a["number"], "b")),
            when(largest_a > largest_b, _membership_struct(largest_b["number"], "a")),
            # Other pairs get a key that cannot match. A null key would shuffle them all to the same partition.
            _membership_struct(-1 - shiftrightunsigned("b", 1), "a"),
        )
        membership_lookup = skippable.select(
            _membership_struct(col("basket.number"), "a").alias("question"), "copies"
        )
        return (
            self._with_lookup(partial_counts, largest_baskets, "a", "b")
            .select("a", "b", "baskets", join_key.alias("question"))
            .join(membership_lookup, "question", "left")
            .select(
                "a", "b", (col("baskets") + coalesce("copies", lit(0))).alias("baskets")
            )
        )

    def _with_lookup(
        self, df: DataFrame, product_lookup: DataFrame, *columns: str
    ) -> DataFrame:
        """Left join an ``a, value`` lookup table on each of ``columns``, adding ``<value>_<column>`` for each."""
        value_column = product_lookup.columns[1]
        for column in columns:
            df = self._bestsellers.join(
                df,
                product_lookup.toDF(column, f"{value_column}_{column}"),
                [column],
                "left",
            )
        return df


def _decompose_cliques(memberships: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return star edges ``a, b`` for each clique in each basket, and the items outside their basket's largest clique."""
    clique_key = ["number", "clique"]
    hot_cliques = HotKeys.find(memberships, clique_key)
    cliques = memberships.groupBy(*clique_key).agg(
        F.min("a").alias("b"), F.count("*").alias("size")
    )
    largest_cliques = cliques.groupBy("number").agg(
        max_by("clique", struct("size", "clique")).alias("clique")
    )
    remaining_items = materialize(
        hot_cliques.join(memberships, largest_cliques, clique_key, "left_anti").drop(
            "clique"
        )
    )
    return (
        hot_cliques.join(memberships, cliques, clique_key).select("a", "b"),
        remaining_items,
    )


def _membership_struct(basket_number: Column, product_column: str) -> Column:
    return struct(basket_number.alias("number"), col(product_column).alias("product"))


def _count_itemsets(subsets: DataFrame) -> DataFrame:
    return subsets.groupBy(*subsets.drop("copies").columns).agg(
        F.sum("copies").alias("baskets")
    )
