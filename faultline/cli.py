"""Command-line interface. Run ``python -m faultline --help`` for the list of commands."""

from __future__ import annotations

import argparse
import dataclasses
import datetime
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from faultline.operators import alerts
from faultline.operators.rendering import render_short
from faultline.plans.batch_jobs import replay_alerts
from faultline.plans.definitions import get_all_jobs
from faultline.session import build_session
from faultline.sinks.text import append_lines
from faultline.sources.lines import (
    DEFAULT_HOST,
    DEFAULT_PORT,
    read_lines,
    read_socket,
    stream_lines,
)
from faultline.sources.tables import HTTP_REQUESTS, stream_parquet
from faultline.sources.topics import FolderTopic, KafkaTopic, Topic
from faultline.streaming import audit, deny_list, findings, monitor, storage, upserts
from faultline.streaming.counter import start_counter
from faultline.streaming.progress import read_progress
from faultline.streaming.publisher import (
    Publisher,
    publish_and_monitor,
    publish_requests,
)

# Streaming jobs other than the alert monitor, keyed by command name.
TOPIC_JOBS = {
    "final-alerts": monitor.FinalAlerts,
    "audited-monitor": audit.AuditedMonitor,
    "bursts": monitor.BurstMonitor,
    "deny-list": deny_list.DenyList,
    "deduplicated-alerts": monitor.DeduplicatingMonitor,
    "episodes": findings.ErrorEpisodes,
    "silences": findings.SilentPartitions,
    "archive": storage.TopicArchive,
    "ingest": storage.RequestIngest,
    "error-feed": storage.ErrorFeed,
    "alert-table": upserts.AlertTable,
    "daily-metrics": upserts.DailyMetrics,
}
REQUEST_JOBS = {
    "cooldown": findings.AlertCooldown,
    "widespread-failures": findings.WidespreadFailures,
    "recovery": findings.FailureRecovery,
}

# Options that override the streaming job field of the same name. Only added for jobs that define the field.
JOB_OPTIONS = {
    "clock": {
        "choices": [basis.name.lower() for basis in monitor.Clock],
        "help": "the time that chooses the window",
    },
    "window_seconds": {"type": int, "help": "length of a window"},
    "threshold": {"type": int, "help": "alert above this many errors"},
    "lateness": {
        "metavar": "INTERVAL",
        "help": "forget state this old, and drop rows that late",
    },
    "lateness_seconds": {"type": int, "help": "wait this long for late rows"},
    "skew_seconds": {
        "type": int,
        "help": "with --lateness, still count lines stamped this far after their arrival",
    },
    "file_times": {
        "action": "store_true",
        "help": "with --lateness, a request arrives when its file is written",
    },
}


def main(argv: Sequence[str] | None = None) -> None:
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    options.command(options)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="faultline", description="Access-log monitoring and analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str,
        handler: Callable,
        *option_groups: Callable,
        doc_source: type | None = None,
    ):
        summary = _get_doc_summary(doc_source or handler)
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(command=handler)
        for add_options in option_groups:
            add_options(subparser)
        return subparser

    monitor_parser = add_command(
        "monitor",
        _run_monitor,
        _add_topic_options,
        _add_output_option,
        _add_trigger_options,
    )
    _add_job_options(monitor_parser, monitor.AlertMonitor)
    monitor_parser.add_argument(
        "--minus-one",
        action="store_true",
        help="read a repeat marker as one copy fewer than it says",
    )
    monitor_parser.add_argument(
        "--quiet",
        action="store_true",
        help="write the alert lines without printing them",
    )
    progress_parser = add_command("progress", _show_progress, _add_output_option)
    progress_parser.add_argument(
        "--batches", type=int, default=20, help="how many of the latest batches to show"
    )
    correct_parser = add_command("correct", _correct_alerts, _add_output_option)
    correct_parser.add_argument(
        "--since",
        type=datetime.date.fromisoformat,
        metavar="DAY",
        help="first UTC day to correct",
    )

    count_parser = add_command("count", _count, _add_trigger_options)
    count_parser.add_argument(
        "--host", default=DEFAULT_HOST, help="host of the TCP feed"
    )
    count_parser.add_argument(
        "--port", type=int, default=DEFAULT_PORT, help="port of the TCP feed"
    )
    count_parser.add_argument(
        "--lines",
        metavar="FOLDER",
        help="watch a folder of text files in place of the TCP feed",
    )

    publish_parser = add_command(
        "publish", _publish, _add_requests_option, _add_topic_options
    )
    publish_parser.add_argument(
        "--archive",
        required=True,
        metavar="FOLDER",
        help="text archive to append the lines to",
    )
    add_command(
        "publish-live",
        _publish_live,
        _add_requests_option,
        _add_topic_options,
        _add_output_option,
        _add_trigger_options,
    )
    add_command("end-to-end", _run_end_to_end, _add_requests_option, _add_output_option)
    add_command(
        "export-short", _export_short_lines, _add_requests_option, _add_output_option
    )
    replay_parser = add_command(
        "replay", _replay, _add_output_option, _add_rule_options
    )
    replay_parser.add_argument(
        "--archive", required=True, metavar="FOLDER", help="folder of UTF-8 log files"
    )

    for jobs, add_source_options in (
        (TOPIC_JOBS, _add_topic_options),
        (REQUEST_JOBS, _add_requests_option),
    ):
        for name, job_cls in jobs.items():
            job_parser = add_command(
                name,
                _run_live_job,
                add_source_options,
                _add_output_option,
                _add_trigger_options,
                doc_source=job_cls,
            )
            job_parser.set_defaults(job=job_cls)
            _add_job_options(job_parser, job_cls)
            if job_cls is upserts.AlertTable:
                job_parser.add_argument(
                    "--history",
                    metavar="FOLDER",
                    help="alert files to fill a new table from",
                )

    add_command("jobs", _list_jobs)
    run_parser = add_command("run", _run_job)
    run_parser.add_argument(
        "name",
        choices=get_all_jobs(),
        metavar="JOB",
        help="a name that the jobs command lists",
    )
    run_parser.add_argument(
        "--data", required=True, metavar="FOLDER", help="folder of Parquet tables"
    )
    run_parser.add_argument(
        "--output",
        metavar="FOLDER",
        help="new folder for the result; without it, print the first rows",
    )
    return parser


def _run_monitor(options: argparse.Namespace) -> None:
    """Monitor the log topic and write an alert line when errors for a client and URL exceed the threshold."""
    job = monitor.AlertMonitor(
        options.output,
        minus_one=options.minus_one,
        echo=not options.quiet,
        **_get_job_overrides(options),
    )
    job.run_until_stopped(
        _build_topic(options).stream(build_session()), **_get_trigger_kwargs(options)
    )


def _show_progress(options: argparse.Namespace) -> None:
    """Show input, dropped-row and state metrics for a streaming job's latest micro-batches."""
    progress_df = read_progress(build_session(), f"{options.output}/progress")
    progress_df.orderBy("batch_id", ascending=False).show(
        options.batches, truncate=False
    )


def _correct_alerts(options: argparse.Namespace) -> None:
    """Backfill alerts that an audited monitor missed or undercounted because it dropped errors."""
    spark = build_session()
    audit.AuditedMonitor.in_folder(spark, options.output).correct(spark, options.since)


def _count(options: argparse.Namespace) -> None:
    """Print the running total of failed GET requests in a stream of log lines."""
    spark = build_session()
    lines = (
        stream_lines(spark, options.lines)
        if options.lines
        else read_socket(spark, options.host, options.port)
    )
    start_counter(lines, **_get_trigger_kwargs(options)).awaitTermination()


def _publish(options: argparse.Namespace) -> None:
    """Publish a request table as combined-format log lines and append them to a text archive."""
    publish_requests(_read_requests(options), _build_topic(options), options.archive)


def _publish_live(options: argparse.Namespace) -> None:
    """Publish and archive requests from a table as new files arrive."""
    job = Publisher(options.output, _build_topic(options))
    job.run_until_stopped(
        _read_request_stream(build_session(), options), **_get_trigger_kwargs(options)
    )


def _run_end_to_end(options: argparse.Namespace) -> None:
    """Publish a request table to a folder topic and run the alert monitor on it using event time."""
    publish_and_monitor(_read_requests(options), options.output)


def _export_short_lines(options: argparse.Namespace) -> None:
    """Export a request table as short-format log lines for the count command."""
    append_lines(render_short(_read_requests(options)), options.output)


def _replay(options: argparse.Namespace) -> None:
    """Recompute historical alerts from a text archive, overwriting the affected dates in the output."""
    lines = read_lines(build_session(), options.archive)
    replay_alerts(
        lines,
        options.output,
        window_seconds=options.window_seconds,
        threshold=options.threshold,
    )


def _run_live_job(options: argparse.Namespace) -> None:
    spark = build_session()
    job = options.job(options.output, **_get_job_overrides(options))
    if getattr(options, "history", None) and not job.has_started(spark):
        job.load_history(read_lines(spark, options.history))
    stream = (
        _read_request_stream(spark, options)
        if "requests" in options
        else _build_topic(options).stream(spark)
    )
    job.run_until_stopped(stream, **_get_trigger_kwargs(options))


def _list_jobs(_options: argparse.Namespace) -> None:
    """List the predefined jobs available to the run command."""
    for name, job in get_all_jobs().items():
        print(f"{name:34}{_get_doc_summary(job)}")


def _run_job(options: argparse.Namespace) -> None:
    """Run a predefined job over a folder of tables."""
    result = get_all_jobs()[options.name](build_session(), options.data)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=False)


def _add_topic_options(parser: argparse.ArgumentParser) -> None:
    topic_group = parser.add_mutually_exclusive_group(required=True)
    topic_group.add_argument(
        "--settings",
        metavar="FILE",
        help="JSON broker settings; secrets come from the environment",
    )
    topic_group.add_argument(
        "--topic-folder",
        metavar="FOLDER",
        help="a folder that stands in for the Kafka topic",
    )


def _add_requests_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--requests",
        required=True,
        metavar="PATH",
        help="Parquet table of request records",
    )


def _add_output_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--output",
        required=True,
        metavar="FOLDER",
        help="folder for the output and any checkpoint",
    )


def _add_trigger_options(parser: argparse.ArgumentParser) -> None:
    trigger_group = parser.add_mutually_exclusive_group()
    trigger_group.add_argument(
        "--every", metavar="INTERVAL", help="time between batches, such as '10 seconds'"
    )
    trigger_group.add_argument(
        "--once", action="store_true", help="process what is there now, then stop"
    )


def _add_rule_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--window-seconds",
        default=alerts.WINDOW_SECONDS,
        **JOB_OPTIONS["window_seconds"],
    )
    parser.add_argument(
        "--threshold", default=alerts.THRESHOLD, **JOB_OPTIONS["threshold"]
    )


def _add_job_options(parser: argparse.ArgumentParser, job_cls: type) -> None:
    for field in dataclasses.fields(job_cls):
        if field.name in JOB_OPTIONS:
            parser.add_argument(
                f"--{field.name.replace('_', '-')}", **JOB_OPTIONS[field.name]
            )


def _get_job_overrides(options: argparse.Namespace) -> dict:
    """Return the streaming job fields set on the command line; unset fields keep the job's defaults."""
    overrides = {
        name: value
        for name, value in vars(options).items()
        if name in JOB_OPTIONS and value is not None
    }
    return {
        name: monitor.Clock[value.upper()] if name == "clock" else value
        for name, value in overrides.items()
    }


def _build_topic(options: argparse.Namespace) -> Topic:
    return (
        KafkaTopic.from_settings(options.settings)
        if options.settings
        else FolderTopic(options.topic_folder)
    )


def _read_requests(options: argparse.Namespace) -> DataFrame:
    return build_session().read.schema(HTTP_REQUESTS.schema).parquet(options.requests)


def _read_request_stream(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return stream_parquet(spark, options.requests, HTTP_REQUESTS.schema)


def _get_trigger_kwargs(options: argparse.Namespace) -> dict:
    if options.once:
        return {"availableNow": True}
    return {"processingTime": options.every} if options.every else {}


def _get_doc_summary(obj: Callable) -> str:
    return inspect.getdoc(obj).splitlines()[0].replace("``", "")
