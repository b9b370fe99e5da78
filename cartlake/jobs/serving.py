"""Publish the materialized views as time series points."""

import logging
from collections.abc import Callable, Iterable
from dataclasses import asdict, dataclass
from datetime import datetime
from enum import StrEnum, auto
from functools import partial, reduce

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_max, count, map_values

from cartlake import files
from cartlake.jobs.views import view_path
from cartlake.metrics.views import INTEGER_FIELDS, VIEWS, View
from cartlake.operators.points import explode_fields, with_batch_line_protocol
from cartlake.session import run_concurrently
from cartlake.sources.line_endpoint import LineEndpoint
from cartlake.sources.point_stores import BatchStore, PublicationLog

log = logging.getLogger(__name__)

# Spark error conditions that indicate a corrupt file or invalid data rather than a cluster failure.
_CORRUPTION_ERRORS = (
    "FAILED_READ_FILE",
    "CANNOT_READ_FILE_FOOTER",
    "CAST_INVALID_INPUT",
)

type _Points = dict[str, DataFrame]


class Status(StrEnum):
    WRITTEN = auto()
    MISSING = auto()
    UNREADABLE = auto()
    EMPTY = auto()
    REFUSED = auto()


@dataclass(frozen=True)
class ViewSyncResult:
    """Sync result for one view. ``points`` counts (tag, time) pairs, so a row with several fields is one point."""

    view_name: str
    status: Status
    points: int = 0


@dataclass(frozen=True)
class SyncReport:
    outcomes: list[ViewSyncResult]

    @property
    def points(self) -> int:
        return sum(outcome.points for outcome in self.outcomes)

    @property
    def errors(self) -> int:
        """Number of failed views. Empty views do not count: a shop without purchases has empty revenue views."""
        return sum(
            outcome.status not in (Status.WRITTEN, Status.EMPTY)
            for outcome in self.outcomes
        )

    def as_table(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(
            pa.Table.from_pylist([asdict(outcome) for outcome in self.outcomes])
        )


def publish_views(
    spark: SparkSession,
    views_root: str,
    store: BatchStore | str,
    published_at: datetime,
    endpoint: LineEndpoint | None = None,
    history: PublicationLog | None = None,
) -> SyncReport:
    """Upsert each valid view's points into the batch store, then write them to ``history`` and ``endpoint`` if given.

    A view that is unreadable, or that the store or the endpoint rejects, is reported without blocking the others.
    Rerun the publication to recover. All views are written to the store in one atomic commit so that readers do not
    see a partial publication. Views are written individually only if that commit fails.
    """
    store = BatchStore(spark, store) if isinstance(store, str) else store
    outcomes, points_by_view = _validate_views(spark, views_root, published_at)
    valid_views = {
        outcome.view_name: points_by_view[outcome.view_name]
        for outcome in outcomes
        if outcome.points
    }

    def build_field_rows(names: Iterable[str]) -> DataFrame:
        return explode_fields(
            reduce(DataFrame.unionByName, map(valid_views.get, names))
        )

    def try_write(write: Callable[[DataFrame], object], *names: str) -> bool:
        try:
            write(build_field_rows(names))
        except (PySparkException, Py4JJavaError, OSError) as error:
            log.warning("The write of %s failed: %.300s", ", ".join(names), error)
            return False
        return True

    def try_send(name: str) -> bool:
        return try_write(
            lambda df: endpoint.write(with_batch_line_protocol(df, INTEGER_FIELDS)),
            name,
        )

    written = list(valid_views)
    if written and not try_write(store.write, *written):
        written = [name for name in written if try_write(store.write, name)]
    if written and history:
        history.append(build_field_rows(written), published_at)
    if endpoint:
        written = [
            name
            for name, is_sent in zip(
                written, run_concurrently(spark, try_send, written)
            )
            if is_sent
        ]
    rejected = {
        name: ViewSyncResult(name, Status.REFUSED)
        for name in valid_views
        if name not in written
    }
    report = SyncReport(
        [rejected.get(outcome.view_name, outcome) for outcome in outcomes]
    )
    view_count = sum(outcome.status == Status.WRITTEN for outcome in report.outcomes)
    log.info(
        "Published %d points from %d views, with %d errors.",
        report.points,
        view_count,
        report.errors,
    )
    return report


def _validate_views(
    spark: SparkSession, views_root: str, published_at: datetime
) -> tuple[list[ViewSyncResult], _Points]:
    """Return the validation result for each view, and the points of the views that could be loaded.

    All views are scanned in one job. If it hits corrupt data, each view is rescanned separately to isolate the failure.
    """
    outcomes = {
        view.name: ViewSyncResult(view.name, Status.UNREADABLE) for view in VIEWS
    }
    points_by_view: _Points = {}

    def load_view(view: View) -> None:
        path = view_path(views_root, view)
        if files.exists(spark, path):
            view_df = spark.read.option("ignoreCorruptFiles", "false").parquet(path)
            points_by_view[view.name] = view.points(view_df, published_at)
        else:
            log.warning("Skipping the view %s: %s does not exist.", view.name, path)
            outcomes[view.name] = ViewSyncResult(view.name, Status.MISSING)

    def scan_views(*names: str) -> None:
        # Count tags and times too, so that column pruning cannot hide corruption from this scan.
        count_exprs = map(
            count, [array_max(map_values("fields")), "tag_value", "point_time"]
        )
        counts = (
            reduce(DataFrame.unionByName, map(points_by_view.get, names))
            .groupBy("measurement")
            .agg(*count_exprs)
            .collect()
        )
        outcomes.update({name: ViewSyncResult(name, Status.EMPTY) for name in names})
        outcomes.update(
            {
                name: ViewSyncResult(name, Status.WRITTEN, points)
                for name, points, *_ in counts
            }
        )

    run_concurrently(spark, partial(_is_readable, load_view), VIEWS)
    if points_by_view and not _is_readable(scan_views, *points_by_view):
        run_concurrently(spark, partial(_is_readable, scan_views), points_by_view)
    return list(outcomes.values()), points_by_view


def _is_readable(read: Callable[..., None], *arguments: object) -> bool:
    """Return whether ``read`` succeeds. Errors other than analysis or data corruption errors are re-raised."""
    try:
        read(*arguments)
    except (PySparkException, Py4JJavaError) as error:
        if not isinstance(error, AnalysisException) and not any(
            condition in str(error) for condition in _CORRUPTION_ERRORS
        ):
            raise
        log.warning("A view cannot be read: %.300s", error)
        return False
    return True
