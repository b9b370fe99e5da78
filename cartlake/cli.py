"""Run the shop's batch jobs, streaming jobs and named queries."""

import argparse
import logging
import os
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from cartlake.functions.times import TimeRange, as_utc
from cartlake.jobs import lake, points, serving, validation, views
from cartlake.jobs.batch_layer import BatchLayer
from cartlake.jobs.both_layers import LambdaPipeline
from cartlake.jobs.dashboard import (
    catch_up,
    read_dashboard,
    refresh_dashboard,
    refresh_live_panels,
)
from cartlake.jobs.hourly import IncrementalHours
from cartlake.plans.catalog import QUERIES
from cartlake.session import session_builder
from cartlake.sources.batch_folders import TARGET_FILE_BYTES, list_superseded_batches
from cartlake.sources.keyed_table import get_keyed_tables
from cartlake.sources.lake import read_events, read_lake
from cartlake.sources.line_endpoint import LineEndpoint
from cartlake.sources.live_store import LiveStore
from cartlake.sources.point_stores import (
    BatchStore,
    PublicationLog,
    SpeedStore,
    read_batch_log,
    read_speed_log,
)
from cartlake.sources.topics import Topic, open_topic
from cartlake.streaming import aggregates, delivery, shoppers
from cartlake.streaming.consumer import Consumer, run

TOKEN_ENV_VAR = "INFLUX_TOKEN"

LIVE_VIEWS = {
    "hourly-metrics": aggregates.HourlyMetrics,
    "lateness": aggregates.Lateness,
    "partition-progress": aggregates.PartitionProgress,
    "sliding-product-views": aggregates.SlidingProductViews,
    "top-lists": aggregates.TopLists,
    "sessions": shoppers.Sessions,
    "open-carts": shoppers.OpenCarts,
    "cart-conversion": shoppers.CartConversion,
    "buyer-revenue": shoppers.BuyerRevenue,
}
STORE_CLASSES = {
    "speed-store": SpeedStore,
    "batch-store": BatchStore,
    "hours": IncrementalHours,
    **LIVE_VIEWS,
}


def _moment(text: str) -> datetime:
    return as_utc(datetime.fromisoformat(text))


_ARGUMENTS = {
    "topic": {"help": "kafka://host:port/name, or a folder of Parquet records"},
    "lake": {"help": "folder of the raw lake"},
    "source": {"help": "Parquet table with the columns of an event"},
    "views": {"help": "folder that holds one folder per view"},
    "batch_store": {"help": "folder of the batch layer's points"},
    "speed_store": {"help": "folder of the speed layer's points"},
    "live_store": {"help": "folder of the speed layer's decoded events"},
    "table": {"help": "folder of the table that the job keeps"},
    "root": {"help": "folder under which the job puts its outputs"},
    "rejects": {"help": "folder for records without an id"},
    "view": {"choices": LIVE_VIEWS},
    "kind": {"choices": STORE_CLASSES},
    "name": {"choices": QUERIES, "metavar": "name", "help": "one of: %(choices)s"},
    "data_dir": {"help": "folder with the five tables of a snapshot"},
    "--kafka-option": {
        "nargs": 2,
        "action": "append",
        "default": [],
        "metavar": ("KEY", "VALUE"),
    },
    "--checkpoint": {"required": True, "help": "folder for the stream's progress"},
    "--every": {
        "help": "keep running, with a batch this often, e.g. '30 seconds'; by default, catch up and end"
    },
    "--from-latest": {
        "action": "store_true",
        "help": "at the first start, skip what the topic already holds",
    },
    "--batch-limit": {
        "type": int,
        "help": "most records (Kafka) or files (folder) per batch",
    },
    "--state-partitions": {
        "type": int,
        "help": "for state that grows with the data; fixed by the first start",
    },
    "--history": {
        "help": "raw lake with earlier purchases, for the first start of buyer-revenue"
    },
    "--at": {"type": _moment, "help": "time of publication; by default, now"},
    "--clock": {
        "type": _moment,
        "help": "time for events that have none; by default, now",
    },
    "--start": {"type": _moment, "help": "by default, a week before the stop"},
    "--stop": {"type": _moment, "help": "excluded; by default, now"},
    "--send-to": {
        "nargs": 3,
        "metavar": ("URL", "ORG", "BUCKET"),
        "help": f"also send the points to this time-series database, with the token in ${TOKEN_ENV_VAR}",
    },
    "--sent-since": {
        "type": _moment,
        "help": "skip earlier records, which the table was started with",
    },
    "--curated": {
        "action": "store_true",
        "help": "the lake is the output of curate, so no time is parsed",
    },
    "--log": {"help": "folder that keeps every write of every publication"},
    "--file-mb": {
        "type": int,
        "default": TARGET_FILE_BYTES >> 20,
        "help": "size of the files to write",
    },
    "--output": {
        "help": "new folder to write the result to as Parquet; by default, print its first rows"
    },
}
_TOPIC_ARGS = ("topic", "--kafka-option")
_STREAM_ARGS = (
    *_TOPIC_ARGS,
    "--checkpoint",
    "--every",
    "--from-latest",
    "--batch-limit",
    "--state-partitions",
)
_PANEL_ARGS = ("--start", "--stop", "--output")

type _Command = Callable[[SparkSession, Namespace], int | None]
_COMMANDS: dict[_Command, Sequence[str]] = {}


def _command(*arguments: str) -> Callable[[_Command], _Command]:
    def register(command: _Command) -> _Command:
        _COMMANDS[command] = arguments
        return command

    return register


@_command(*_STREAM_ARGS, "lake")
def ingest(spark: SparkSession, args: Namespace) -> None:
    """Stream the topic into the raw lake."""
    run(delivery.ingest(_create_consumer(spark, args), args.lake))


@_command(*_STREAM_ARGS)
def tail(spark: SparkSession, args: Namespace) -> None:
    """Print the first events of each micro-batch."""
    run(delivery.console_tail(_create_consumer(spark, args)))


@_command(*_STREAM_ARGS, "speed_store", "--clock", "--send-to")
def speed_layer(spark: SparkSession, args: Namespace) -> None:
    """Write one point per event to the speed store."""
    run(
        *delivery.speed_layer(
            _create_consumer(spark, args),
            SpeedStore(spark, args.speed_store),
            args.clock,
            _create_endpoint(args),
        )
    )


@_command(*_STREAM_ARGS, "root", "--clock")
def fan_out(spark: SparkSession, args: Namespace) -> None:
    """Append every record to a point log and to a debug copy."""
    run(
        *delivery.fan_out(
            _create_consumer(spark, args),
            f"{args.root}/points",
            f"{args.root}/debug",
            args.clock,
        )
    )


@_command(*_STREAM_ARGS, "table")
def deduplicate(spark: SparkSession, args: Namespace) -> None:
    """Deduplicate events by id and append them to the table."""
    run(delivery.deduplicate(_create_consumer(spark, args), args.table))


@_command("view", *_STREAM_ARGS, "table", "--history")
def live(spark: SparkSession, args: Namespace) -> None:
    """Run the streaming job that maintains a live view."""
    options = {"history": read_events(spark, args.history)} if args.history else {}
    run(
        LIVE_VIEWS[args.view](spark, args.table, **options).job(
            _create_consumer(spark, args)
        )
    )


@_command("view", "table", "--output")
def read_live(spark: SparkSession, args: Namespace) -> None:
    """Read a live view."""
    _write_or_show(LIVE_VIEWS[args.view](spark, args.table).read(), args)


@_command("lake", "views", "--curated")
def refresh_views(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the 13 metric views from the lake."""
    read_fn = lake.read_curated if args.curated else read_events
    views.write_views(read_fn(spark, args.lake), args.views)


@_command("views", "batch_store", "--at", "--send-to", "--log")
def publish_views(spark: SparkSession, args: Namespace) -> int:
    """Publish the stored views as points. Exits with 1 if a view is missing, unreadable or rejected."""
    published_at = args.at or _now()
    publication_log = PublicationLog(spark, args.log) if args.log else None
    report = serving.publish_views(
        spark,
        args.views,
        args.batch_store,
        published_at,
        _create_endpoint(args),
        publication_log,
    )
    return _exit_code(report)


@_command(*_TOPIC_ARGS, "root", "--at", "--send-to")
def batch_layer(spark: SparkSession, args: Namespace) -> int:
    """Ingest, refresh the views and publish them, in that order."""
    return _exit_code(
        BatchLayer.under(args.root).run(
            spark,
            _open_topic_from_args(args),
            args.at or _now(),
            _create_endpoint(args),
        )
    )


@_command("lake", "root", "--at", *_PANEL_ARGS)
def both_layers(spark: SparkSession, args: Namespace) -> None:
    """Replay a lake to a new topic, run the batch and speed layers, and compute all panels."""
    published_at = args.at or _now()
    _write_or_show(
        LambdaPipeline(spark, args.root).run(
            read_lake(spark, args.lake), published_at, _get_time_range(args)
        ),
        args,
    )


@_command(*_STREAM_ARGS, "live_store", "--sent-since")
def live_events(spark: SparkSession, args: Namespace) -> None:
    """Stream the topic's events into the live store."""
    catch_up(
        _create_consumer(spark, args),
        LiveStore(spark, args.live_store),
        args.sent_since,
    )


@_command("batch_store", *_TOPIC_ARGS, "live_store", "--checkpoint", *_PANEL_ARGS)
def dashboard(spark: SparkSession, args: Namespace) -> None:
    """Update the live store and compute all panels for a time range."""
    consumer = Consumer(spark, _open_topic_from_args(args), args.checkpoint)
    store = LiveStore(spark, args.live_store)
    _write_or_show(
        refresh_dashboard(args.batch_store, consumer, store, _get_time_range(args)),
        args,
    )


@_command(*_TOPIC_ARGS, "live_store", "--checkpoint", "--sent-since", *_PANEL_ARGS)
def live_dashboard(spark: SparkSession, args: Namespace) -> None:
    """Update the live store and run the six live queries for a time range."""
    consumer = Consumer(spark, _open_topic_from_args(args), args.checkpoint)
    store = LiveStore(spark, args.live_store)
    _write_or_show(
        refresh_live_panels(consumer, store, _get_time_range(args), args.sent_since),
        args,
    )


@_command("batch_store", "live_store", *_PANEL_ARGS)
def read_panels(spark: SparkSession, args: Namespace) -> None:
    """Compute all panels from the batch and live stores, relying on other jobs to update them."""
    _write_or_show(
        read_dashboard(
            args.batch_store, LiveStore(spark, args.live_store), _get_time_range(args)
        ),
        args,
    )


@_command("lake", *_TOPIC_ARGS)
def replay(spark: SparkSession, args: Namespace) -> None:
    """Publish every row of the lake to the topic."""
    lake.publish_lake(spark, args.lake, _open_topic_from_args(args))


@_command("source", "lake")
def import_lake(spark: SparkSession, args: Namespace) -> None:
    """Copy an existing Parquet table of events into the lake."""
    lake.import_lake(spark, args.source, args.lake)


@_command("lake", "root")
def curate(spark: SparkSession, args: Namespace) -> None:
    """Parse event times, partition the events by day, and quarantine rows without a valid time."""
    lake.curate_lake(spark, args.lake, args.root)


@_command(*_TOPIC_ARGS, "root")
def validate(spark: SparkSession, args: Namespace) -> None:
    """Split the topic's records into accepted events and quarantined records."""
    validation.validate_topic(spark, _open_topic_from_args(args), args.root)


@_command(*_TOPIC_ARGS, "lake", "rejects")
def recover(spark: SparkSession, args: Namespace) -> None:
    """Append the topic's events that are missing from the lake."""
    lake.merge_topic_into_lake(
        spark, _open_topic_from_args(args), args.lake, args.rejects
    )


@_command(*_TOPIC_ARGS, "speed_store", "--clock")
def backfill(spark: SparkSession, args: Namespace) -> None:
    """Write all the topic's records to the speed store."""
    points.backfill_speed_store(
        spark, _open_topic_from_args(args), args.speed_store, args.clock or _now()
    )


@_command("speed_store", "batch_store", "root")
def export_lines(spark: SparkSession, args: Namespace) -> None:
    """Export both stores, or their write logs, as line-protocol files."""
    points.export_lines(
        read_speed_log(spark, args.speed_store),
        read_batch_log(spark, args.batch_store),
        args.root,
    )


@_command("lake", "table")
def rebuild_hours(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the incremental hourly metrics from the lake."""
    IncrementalHours(spark, args.table).rebuild(read_events(spark, args.lake))


@_command(*_TOPIC_ARGS, "table", "--sent-since", "--output")
def fold_hours(spark: SparkSession, args: Namespace) -> None:
    """Merge unprocessed records into the hourly metrics and output the result."""
    hourly_metrics = IncrementalHours(spark, args.table)
    records = _open_topic_from_args(args).read(spark)
    hourly_metrics.fold(
        records.filter(records.record_time >= args.sent_since)
        if args.sent_since
        else records
    )
    _write_or_show(hourly_metrics.read(), args)


@_command("lake", "--file-mb")
def compact_lake(spark: SparkSession, args: Namespace) -> None:
    """Compact the lake's small files and list the superseded folders."""
    lake.compact_lake(spark, args.lake, args.file_mb << 20)
    print(*list_superseded_batches(spark, args.lake), sep="\n")


@_command("live_store", "--file-mb")
def compact_live_store(spark: SparkSession, args: Namespace) -> None:
    """Compact the live store's small files and list the superseded folders."""
    LiveStore(spark, args.live_store).compact(args.file_mb << 20)
    print(*list_superseded_batches(spark, args.live_store), sep="\n")


@_command("kind", "table")
def compact(spark: SparkSession, args: Namespace) -> None:
    """Compact a table's commits to avoid a shuffle on read, and list the superseded folders."""
    for table in get_keyed_tables(STORE_CLASSES[args.kind](spark, args.table)):
        table.compact()
        for folder in table.superseded():
            print(folder)


@_command("name", "data_dir", "--output")
def query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query on a snapshot."""
    _write_or_show(QUERIES[args.name](spark, args.data_dir), args)


def build_parser() -> argparse.ArgumentParser:
    main_parser = argparse.ArgumentParser(
        prog="cartlake", description=__doc__, epilog="Times are ISO-8601, in UTC."
    )
    subparsers = main_parser.add_subparsers(required=True, metavar="command")
    for command, arguments in _COMMANDS.items():
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"), help=command.__doc__
        )
        subparser.set_defaults(command=command)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    return main_parser


def main(argv: Sequence[str] | None = None) -> int:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("cartlake").setLevel(logging.INFO)
    return args.command(session_builder().getOrCreate(), args) or 0


def _now() -> datetime:
    return datetime.now(UTC).replace(microsecond=0)


def _get_time_range(args: Namespace) -> TimeRange:
    stop = args.stop or datetime.now(UTC)
    return TimeRange(args.start, stop) if args.start else TimeRange.ending(stop)


def _open_topic_from_args(args: Namespace) -> Topic:
    return open_topic(
        args.topic, getattr(args, "batch_limit", None), dict(args.kafka_option)
    )


def _create_consumer(spark: SparkSession, args: Namespace) -> Consumer:
    return Consumer(
        spark,
        _open_topic_from_args(args),
        args.checkpoint,
        args.every,
        args.from_latest,
        args.state_partitions,
    )


def _create_endpoint(args: Namespace) -> LineEndpoint | None:
    if not args.send_to:
        return None
    if TOKEN_ENV_VAR not in os.environ:
        raise SystemExit(f"--send-to needs the database's token in ${TOKEN_ENV_VAR}.")
    return LineEndpoint(*args.send_to, token=os.environ[TOKEN_ENV_VAR])


def _exit_code(report: serving.SyncReport) -> int:
    return 1 if report.errors else 0


def _write_or_show(df: DataFrame, args: Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(50, truncate=False)
