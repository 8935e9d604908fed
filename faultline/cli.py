"""Error-rate monitoring for web access logs.

A SOURCE or SINK is kafka://BROKERS/TOPIC, or a folder on any file system that Spark can access.
"""

import argparse
import json
import logging
import os
import signal
from collections.abc import Callable, Sequence
from dataclasses import fields, replace
from datetime import date

from pyspark.sql import SparkSession

from faultline.jobs.backfill import backfill_alerts
from faultline.jobs.calibrate import calibrate, calibrate_on_counts, validate
from faultline.jobs.publish import publish_requests
from faultline.jobs.totals import RunningTotals
from faultline.plans.index import get_queries
from faultline.policy import BATCH_SECONDS, DEFAULT_THRESHOLDS, PERIOD_MINUTES
from faultline.session import get_session
from faultline.sources.catalog import SCHEMAS
from faultline.sources.scratch import scratch_scope
from faultline.sources.threshold_file import InvalidThresholdFile, load_thresholds
from faultline.sources.topics import KafkaTopic, TextFolder, TopicArchive
from faultline.streaming import cooldown, digests, ingest, sequences, stateful, windows
from faultline.streaming.job import StreamJob
from faultline.streaming.monitor import Monitor, TriggerMonitor
from faultline.streaming.thresholds import (
    PreviousPeriod,
    SavedVersions,
    ThresholdPolicy,
    WatchedFile,
)

log = logging.getLogger(__name__)

KAFKA_SCHEME = "kafka://"

Command = Callable[[SparkSession, argparse.Namespace], int | None]
"""A subcommand handler, which may return an exit code."""

STREAM_JOBS: dict[str, type[StreamJob]] = {
    "ingest-logs": ingest.LogIngest,
    "clean-log": sequences.CleanLog,
    "sessions": sequences.ClientSessions,
    "retries": sequences.RetryRecovery,
    "sliding-alerts": windows.SlidingAlerts,
    "transitions": windows.AlertTransitions,
    "top-urls": windows.TopFailingUrls,
    "minute-rates": stateful.EventTimeRates,
    "first-errors": stateful.FirstSeenErrors,
    "heavy-hitters": digests.ErrorHeavyHitters,
    "silences": digests.SilenceAlerts,
    "ingest-alerts": ingest.AlertIngest,
    "alert-state": ingest.AlertState,
    "notifications": cooldown.AlertCooldown,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand and return its exit code."""
    args = _parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("faultline").setLevel(logging.INFO)

    spark = get_session(f"faultline {args.command}")
    try:
        with scratch_scope(spark):
            return args.run(spark, args) or 0
    except InvalidThresholdFile as error:
        log.error("%s", error)
        return 1


def open_topic(
    location: str, kafka_options: Sequence[tuple[str, str]] = ()
) -> KafkaTopic | TopicArchive:
    """Resolve ``location`` to a Kafka topic or a folder of archived records."""
    if not location.startswith(KAFKA_SCHEME):
        return TopicArchive(location)
    brokers, _, topic = location.removeprefix(KAFKA_SCHEME).partition("/")
    if not brokers or not topic:
        raise ValueError(f"expected {KAFKA_SCHEME}BROKERS/TOPIC, not {location}")
    return KafkaTopic(brokers, topic, options=dict(kafka_options))


def _calibrate(spark: SparkSession, args: argparse.Namespace) -> int:
    """Compute thresholds from the full history, save them, and report how many alerts they would raise."""
    calibration = calibrate(
        spark,
        open_topic(args.source, args.kafka_option),
        args.output,
        args.period_minutes,
    )
    return 1 if calibration.source_failed else 0


def _validate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Backtest a threshold file against the full history."""
    validate(spark, open_topic(args.source, args.kafka_option), args.thresholds).show(
        vertical=True
    )


def _monitor(spark: SparkSession, args: argparse.Namespace) -> None:
    """Monitor the log stream and alert on every ten-second error rate that exceeds its threshold."""
    is_topic = args.sink.startswith(KAFKA_SCHEME) or args.as_records
    sink = (
        open_topic(args.sink, args.kafka_option) if is_topic else TextFolder(args.sink)
    )
    source = _stream_source(args)
    monitor_kwargs = {"sink": sink, "progress": args.progress, "stats": args.stats}
    if args.per_trigger:
        monitor = TriggerMonitor(
            spark,
            source,
            thresholds=load_thresholds(spark, args.thresholds),
            **monitor_kwargs,
        )
    else:
        monitor = Monitor(
            spark, source, thresholds=_threshold_policy(spark, args), **monitor_kwargs
        )
    _run_stream_job(monitor, args)


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job by name. New jobs start from the earliest offset by default."""
    source = _stream_source(args)
    _run_stream_job(
        STREAM_JOBS[args.job](
            spark, source, output=args.output, progress=args.progress, **dict(args.set)
        ),
        args,
    )


def _publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish a Parquet table of served requests as access-log lines."""
    requests = spark.read.schema(SCHEMAS["served_requests"]).parquet(args.requests)
    publish_requests(
        requests,
        open_topic(args.sink, args.kafka_option),
        args.quarantine,
        args.delivery,
    )


def _backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Backfill alerts from rotated log files, partitioning the output by day."""
    thresholds = (
        load_thresholds(spark, args.thresholds)
        if args.thresholds
        else DEFAULT_THRESHOLDS
    )
    backfill_alerts(spark, args.logs, args.output, args.quarantine, thresholds)


def _totals(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge completed UTC days into the running totals for each client and URL."""
    records = open_topic(args.source, args.kafka_option).read(spark)
    totals = RunningTotals(spark, args.output)
    for day in args.day:
        log.info(
            "%s: %s",
            day,
            "merged" if totals.merge_day(records, day) else "was merged before",
        )
    if args.calibrate:
        calibrate_on_counts(totals.entity_counts(), args.calibrate)


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a predefined query on a folder of tables, and save the result or show its first rows."""
    result = get_queries()[args.name](spark, args.tables)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=80)


def _stream_source(args: argparse.Namespace) -> KafkaTopic | TopicArchive:
    offset_options = [("startingOffsets", args.start_at)] if args.start_at else []
    source = open_topic(args.source, [*offset_options, *args.kafka_option])
    if isinstance(source, TopicArchive):
        return replace(
            source,
            files_per_delivery=args.files_per_delivery,
            start_at_latest=args.start_at == "latest",
        )
    return source


def _threshold_policy(
    spark: SparkSession, args: argparse.Namespace
) -> str | ThresholdPolicy:
    if args.watch:
        return WatchedFile(spark, args.watch)
    if args.versions:
        return SavedVersions(spark, args.versions)
    return PreviousPeriod(args.recalibrate) if args.recalibrate else args.thresholds


def _run_stream_job(job: StreamJob, args: argparse.Namespace) -> None:
    if args.drain:
        job.drain()
    else:
        for signum in (signal.SIGINT, signal.SIGTERM):
            signal.signal(signum, lambda *_: job.stop())
        job.run(args.trigger_seconds)
        log.info("Stopped; a restart goes on from %s", job.progress)


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, not {text}")
    return key, value


def _parse_setting(text: str) -> tuple[str, object]:
    name, value = _parse_key_value(text)
    return name, json.loads(value)


def _add_kafka_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--kafka-option",
        action="append",
        default=[],
        type=_parse_key_value,
        metavar="KEY=VALUE",
        help="passed to the Kafka connector; may be repeated",
    )


def _add_source(parser: argparse.ArgumentParser) -> None:
    brokers = os.environ.get("KAFKA_BROKER")
    topic = os.environ.get("KAFKA_TOPIC", "http-logs")
    default = f"{KAFKA_SCHEME}{brokers}/{topic}" if brokers else None
    parser.add_argument(
        "--source",
        default=default,
        required=not default,
        help="by default KAFKA_TOPIC on KAFKA_BROKER",
    )
    _add_kafka_options(parser)


def _add_stream_options(parser: argparse.ArgumentParser) -> None:
    _add_source(parser)
    parser.add_argument(
        "--progress", required=True, help="the folder from which a restart goes on"
    )
    parser.add_argument(
        "--files-per-delivery",
        type=int,
        help="take a folder's backlog in deliveries of this size",
    )
    parser.add_argument(
        "--start-at",
        choices=("earliest", "latest"),
        help="where a first start begins; by default latest for a monitor on Kafka, else earliest",
    )
    trigger_group = parser.add_mutually_exclusive_group()
    trigger_group.add_argument(
        "--trigger-seconds",
        type=int,
        default=BATCH_SECONDS,
        help="how often to look for new records",
    )
    trigger_group.add_argument(
        "--drain",
        "--once",
        action="store_true",
        help="stop after the records that are there now",
    )


def _parse_args(argv: Sequence[str] | None) -> argparse.Namespace:
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "monitor" and args.per_trigger and not args.thresholds:
        parser.error("--per-trigger needs --thresholds")
    if args.command == "stream":
        for name in dict(args.set).keys() - {
            field.name for field in fields(STREAM_JOBS[args.job])
        }:
            parser.error(f"{args.job} has no setting {name}")
    return args


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="faultline", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(name: str, handler: Command) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    command = add_command("calibrate", _calibrate)
    _add_source(command)
    command.add_argument(
        "--output",
        action="append",
        required=True,
        help="a threshold file to write; may be repeated",
    )
    default_period = os.environ.get("ANALYSIS_DURATION_MINUTES", PERIOD_MINUTES)
    command.add_argument(
        "--period-minutes",
        type=int,
        default=default_period,
        help="noted in the file's metadata",
    )

    command = add_command("validate", _validate)
    _add_source(command)
    command.add_argument("--thresholds", required=True, help="the threshold file")

    command = add_command("monitor", _monitor)
    _add_stream_options(command)
    policy_group = command.add_mutually_exclusive_group(required=True)
    policy_group.add_argument(
        "--thresholds",
        metavar="FILE",
        help="load this file at start; defaults if it is missing",
    )
    policy_group.add_argument(
        "--watch", metavar="FILE", help="load this file again for every delivery"
    )
    policy_group.add_argument(
        "--versions",
        metavar="TABLE",
        help="judge each batch by the version saved when it began",
    )
    policy_group.add_argument(
        "--recalibrate",
        metavar="TABLE",
        help="derive thresholds every half hour and save them here",
    )
    command.add_argument(
        "--sink", required=True, help="a topic, or a folder for JSON Lines files"
    )
    command.add_argument(
        "--as-records",
        action="store_true",
        help="write the folder so that it can be a source",
    )
    command.add_argument(
        "--stats", help="the table of figures per batch; by default under --progress"
    )
    command.add_argument(
        "--per-trigger",
        action="store_true",
        help="judge what each trigger brings as one batch",
    )

    command = add_command("stream", _stream)
    command.add_argument("job", choices=STREAM_JOBS)
    _add_stream_options(command)
    command.set_defaults(start_at="earliest")
    command.add_argument(
        "--output", required=True, help="the folder for the job's tables"
    )
    command.add_argument(
        "--set",
        action="append",
        default=[],
        type=_parse_setting,
        metavar="NAME=JSON",
        help="such as pause_seconds=600",
    )

    command = add_command("publish", _publish)
    command.add_argument(
        "--requests", required=True, help="the Parquet table of served requests"
    )
    command.add_argument("--sink", required=True, help="the log topic")
    _add_kafka_options(command)
    command.add_argument(
        "--quarantine",
        required=True,
        help="the table for requests that make no valid line",
    )
    command.add_argument(
        "--delivery",
        required=True,
        help="a name for this load; the same name again is a retry",
    )

    command = add_command("backfill", _backfill)
    command.add_argument("--logs", required=True, help="the folder of log files")
    command.add_argument(
        "--thresholds", help="a threshold file, in place of the defaults"
    )
    command.add_argument(
        "--output", required=True, help="the alert table, with one folder per UTC day"
    )
    command.add_argument(
        "--quarantine",
        required=True,
        help="the table for lines without a status or a time",
    )

    command = add_command("totals", _totals)
    _add_source(command)
    command.add_argument(
        "--day",
        action="append",
        required=True,
        type=date.fromisoformat,
        help="may be repeated",
    )
    command.add_argument("--output", required=True, help="the table of totals")
    command.add_argument(
        "--calibrate",
        action="append",
        metavar="FILE",
        help="then derive thresholds from the totals",
    )

    command = add_command("query", _query)
    command.add_argument(
        "name", choices=get_queries(), metavar="NAME", help="one of: %(choices)s"
    )
    command.add_argument("--tables", required=True, help="the folder of input tables")
    command.add_argument("--output", help="a new folder for the result, as Parquet")
    return parser
