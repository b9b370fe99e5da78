"""Unit price estimation from order totals, since order lines do not include prices.

Uses ridge regression with one coefficient per product: its offset from a prior price. The conjugate gradient solver
is built on joins, so it scales to any catalogue size, and iterates until the loss is provably close to its minimum.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    col,
    explode,
    forall,
    inline,
    lit,
    monotonically_increasing_id,
    when,
)

from cartlake.operators.events import filter_stage
from cartlake.operators.skew import repeated_join
from cartlake.scratch import IterationState, materialize

# Orders with a mean unit price outside this range are treated as data errors. The midpoint is the prior price.
PLAUSIBLE_PRICE_RANGE = (10, 100)
MAX_ITERATIONS = 1000
# Orders with up to this many lines are exploded into product pairs. Longer ones would yield far more pairs than lines.
MAX_PAIRED_LINES = 8

type _Multiply = Callable[[DataFrame, str], DataFrame]


def estimate_unit_prices(
    events: DataFrame,
    price_range: tuple[int, int] = PLAUSIBLE_PRICE_RANGE,
    tolerance: float = 0.05,
) -> DataFrame:
    """Return ``product_id, units, unit_price``, with the loss within a relative ``tolerance`` of its minimum.

    The loss is the squared error of the order totals plus each price's squared distance from the prior. The solver
    is initialized with the mean unit price of each product's orders.
    """
    prior = sum(price_range) / 2
    quantity = col("quantity").cast("double")
    orders = materialize(_prepare_training_orders(events, price_range, prior))
    lines = orders.select("order_lines", "order_units", "surplus", inline("items"))
    initial_state = materialize(
        lines.groupBy("product_id").agg(
            F.sum("quantity").alias("units"),
            F.sum(quantity * col("surplus")).alias("target"),
            (1 + F.sum(quantity**2)).alias("diagonal"),
            (
                1 + F.sum(when(col("order_lines") == 1, quantity**2).otherwise(0))
            ).alias("least_curvature"),
            (
                F.sum(quantity * col("surplus") / col("order_units"))
                / (1 + F.sum(quantity))
            ).alias("offset"),
        )
    )
    loss_at_prior = orders.agg(F.sum(F.pow("surplus", 2))).first()[0] or 0.0
    with _normal_matrix_operator(orders) as matvec:
        solution = _solve_conjugate_gradient(
            matvec, initial_state.drop("units"), loss_at_prior, tolerance
        )
    estimates = solution.select(
        "product_id", (prior + col("offset")).alias("unit_price")
    )
    return initial_state.select("product_id", "units").join(estimates, "product_id")


def _prepare_training_orders(
    events: DataFrame, price_range: tuple[int, int], prior: float
) -> DataFrame:
    """Return valid orders with ``surplus``, the order total minus its cost at the prior price."""
    min_price, max_price = price_range
    all_lines_valid = forall(
        "items", lambda line: line.product_id.isNotNull() & (line.quantity > 0)
    )
    units = aggregate(
        "items", lit(0).cast("bigint"), lambda acc, line: acc + line.quantity
    )
    return (
        filter_stage(events, "buys")
        .filter(
            (array_size("items") > 0)
            & all_lines_valid
            & col("total").between(min_price * units, max_price * units)
        )
        .select(
            monotonically_increasing_id().alias("order"),
            array_size("items").alias("order_lines"),
            units.alias("order_units"),
            (col("total") - prior * units).alias("surplus"),
            "items",
        )
    )


def _solve_conjugate_gradient(
    matvec: _Multiply, start: DataFrame, loss_at_prior: float, tolerance: float
) -> DataFrame:
    """Solve the normal equations ``(X'X + I) offset = target``, storing vectors as columns with one row per product.

    The matrix is bounded below by the diagonal ``least_curvature``, derived from the penalty and single-line orders.
    The sum of ``residual**2 / least_curvature`` therefore bounds the optimality gap and gives the stopping criterion.
    Only four vectors carry over between iterations. The next ``rho`` (the preconditioned squared residual norm) is
    derived algebraically, so a single aggregation yields all the scalars.
    """
    offset, residual, direction, matvec_result, diagonal = map(
        col, ("offset", "residual", "direction", "image", "diagonal")
    )
    checkpoint = IterationState()
    state = checkpoint.advance(
        matvec(start, "offset").withColumn("residual", col("target") - matvec_result)
    )
    loss_reduction = (
        state.agg(F.sum(offset * (col("target") + residual))).first()[0] or 0.0
    )
    state = state.drop("target").withColumn("direction", residual / diagonal)
    for _ in range(MAX_ITERATIONS):
        state = checkpoint.advance(matvec(state, "direction"))
        penalty, gap_bound, rho, slope, curvature, cross_term, matvec_norm_sq = (
            state.agg(
                F.sum(offset * offset),
                F.sum(residual * residual / col("least_curvature")),
                F.sum(residual * residual / diagonal),
                F.sum(residual * direction),
                F.sum(matvec_result * direction),
                F.sum(matvec_result * residual / diagonal),
                F.sum(matvec_result * matvec_result / diagonal),
            ).first()
        )
        # The margin prevents floating-point error from overstating the loss.
        loss = max(loss_at_prior * (1 - 1e-9) - loss_reduction, penalty or 0)
        if not gap_bound or gap_bound <= tolerance * (loss - gap_bound):
            return state
        alpha = rho / curvature
        loss_reduction += alpha * (2 * slope - alpha * curvature)
        beta = max(1 - alpha * (2 * cross_term - alpha * matvec_norm_sq) / rho, 0.0)
        state = state.withColumns(
            {
                "offset": offset + alpha * direction,
                "residual": residual - alpha * matvec_result,
            }
        )
        state = state.withColumn("direction", residual / diagonal + beta * direction)
    raise ArithmeticError(
        f"The prices did not converge in {MAX_ITERATIONS} iterations."
    )


@contextmanager
def _normal_matrix_operator(orders: DataFrame) -> Iterator[_Multiply]:
    """Yield a function that multiplies a column of a per-product table by ``X'X + I`` and stores it as ``image``.

    Short orders are pre-aggregated into one weight per product pair, so each task shuffles at most one partial sum
    per product regardless of the order count. Long orders need two joins: from products to orders and back.
    """
    is_short = col("order_lines") <= MAX_PAIRED_LINES
    quantity = col("quantity").cast("double")
    pairs = (
        orders.filter(is_short)
        .select("items", explode("items").alias("source"))
        .select("source", inline("items"))
        .groupBy(col("source.product_id").alias("src"), col("product_id").alias("dst"))
        .agg(F.sum(quantity * col("source.quantity")).alias("weight"))
    )
    lines = orders.filter(~is_short).select("order", inline("items"))
    lines = lines.select(
        col("product_id").alias("src"),
        col("order").alias("dst"),
        quantity.alias("weight"),
    )
    edges = materialize(
        pairs.withColumn("to_order", lit(False)).union(
            lines.withColumn("to_order", lit(True))
        )
    )
    reverse_edges = edges.filter("to_order").select(
        col("dst").alias("src"), col("src").alias("dst"), "weight"
    )
    with (
        repeated_join(edges, "src") as join_edges,
        repeated_join(reverse_edges, "src") as join_reverse_edges,
    ):

        def matvec(state: DataFrame, vector_col: str) -> DataFrame:
            term = (col("weight") * col("image")).alias("image")
            total = F.sum("image").alias("image")
            messages = join_edges(
                state.select(
                    col("product_id").alias("src"), col(vector_col).alias("image")
                )
            )
            per_order = (
                messages.filter("to_order")
                .select(col("dst").alias("src"), term)
                .groupBy("src")
                .agg(total)
            )
            terms = (
                messages.filter(~col("to_order"))
                .select("dst", term)
                .union(join_reverse_edges(per_order).select("dst", term))
            )
            per_product = terms.groupBy(col("dst").alias("product_id")).agg(total)
            return (
                state.drop("image")
                .join(per_product, "product_id")
                .withColumn("image", col("image") + col(vector_col))
            )

        yield matvec
