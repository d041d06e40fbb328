"""The command line: `python -m cadencia --help`."""

import argparse
import inspect
from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from cadencia.periods import LAUNCH_COMPARISON, Comparison, Period
from cadencia.plans.audience import overlap as audiences
from cadencia.plans.dashboard.recommendations import CTR_TARGET
from cadencia.plans.dashboard.refresh import refresh_dashboard
from cadencia.plans.dashboard.segmentation import write_segmentation_report
from cadencia.plans.exploration import date_ranges
from cadencia.plans.exploration.profiling import schema_report
from cadencia.plans.exploration.report import write_exploratory_report
from cadencia.plans.ingest.export import ingest_deliveries, ingest_export
from cadencia.registry import discover_queries
from cadencia.session import build_session
from cadencia.sources.csv_files import read_csv, write_csv
from cadencia.sources.output import OutputFolder
from cadencia.sources.tables import (
    APP_EVENTS,
    PLAYS,
    RECOMMENDATIONS,
    VIDEO_CATALOG,
    Source,
)
from cadencia.streaming.export import read_load_log, start_export_ingest
from cadencia.streaming.silences import SILENCE_THRESHOLD, start_silent_feeds


def run(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run one of the listed queries on a data folder, or on a loaded export."""
    source = Source(options.data, options.dates)
    return discover_queries()[options.query](spark, source, **_query_options(options))


def profile(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """List the columns of any CSV file, with their inferred types and missing values."""
    return schema_report(read_csv(spark, options.csv))


def report(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Write the exploratory report on a CSV export."""
    return write_exploratory_report(
        spark,
        options.export,
        options.output,
        options.country,
        options.dates,
        options.date_format,
    )


def segments(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Load a CSV export, and write its rhythm and age panels."""
    return write_segmentation_report(
        spark, options.export, options.output, options.dates, options.date_format
    )


def ingest(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Load a CSV export into a typed table of plays."""
    return ingest_export(
        spark, options.export, options.output, options.strict, options.date_format
    )


def deliveries(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Load CSV deliveries with unknown date formats, or line breaks in their fields."""
    return ingest_deliveries(spark, options.landing, options.output)


def watch(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Load the new CSV files in a landing folder, once or at an interval."""
    start_export_ingest(
        spark,
        options.landing,
        options.output,
        options.interval,
        date_format=options.date_format,
    ).awaitTermination()
    return read_load_log(spark, options.output)


def dashboard(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Refresh the dashboard's tables for a baseline and a current period."""
    tables = (PLAYS, APP_EVENTS, RECOMMENDATIONS, VIDEO_CATALOG)
    periods = _build_comparison(options)
    return refresh_dashboard(
        *[table.read(spark, options.data) for table in tables],
        options.output,
        periods,
        periods.first_churn_period(options.churn_days),
        options.target,
    )


def summarise(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Add whole days of plays to the stored audience sketches and daily summaries."""
    plays = PLAYS.read(spark, Source(options.data, options.dates))
    audiences.update_sketches(plays, options.output)
    return date_ranges.write_daily_summaries(plays, options.output, options.dates).drop(
        "sketch"
    )


def percentiles(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Give percentiles of the numeric play columns over some days, from stored summaries."""
    summaries = OutputFolder(spark, options.output).read(date_ranges.SUMMARY_TABLE)
    return date_ranges.percentiles_for_period(
        summaries, options.dates, percents=options.percents
    )


def overlap(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Estimate the viewers that some audiences share with others, from stored sketches."""
    sketches = OutputFolder(spark, options.output).read(audiences.SKETCH_TABLE)
    return audiences.estimate_group_overlap(sketches, options.audiences, options.others)


def alerts(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Check new events for types that have fallen silent, once or at an interval."""
    events = APP_EVENTS.stream(spark, options.data)
    pause = timedelta(hours=options.hours)
    start_silent_feeds(
        events, options.output, options.interval, pause
    ).awaitTermination()
    return (
        OutputFolder(spark, options.output)
        .read("alerts")
        .orderBy("run_no", ascending=False)
    )


def show(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Read the current version of a table in an output folder."""
    return OutputFolder(spark, options.output).read(options.table)


def _build_comparison(options: argparse.Namespace) -> Comparison:
    return Comparison(
        options.baseline or LAUNCH_COMPARISON.baseline,
        options.current or LAUNCH_COMPARISON.current,
    )


def _query_options(options: argparse.Namespace) -> dict:
    periods = (
        _build_comparison(options) if options.baseline or options.current else None
    )
    given = {"output": options.output, "periods": periods, "target": options.target}
    return {name: value for name, value in given.items() if value is not None}


class _StorePeriod(argparse.Action):
    def __call__(self, parser, options, days, flag=None) -> None:
        try:
            setattr(options, self.dest, Period(*map(date.fromisoformat, days)))
        except ValueError as error:
            parser.error(f"{flag}: {error}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="cadencia")
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="List the queries.")

    def add(job, *arguments: str) -> argparse.ArgumentParser:
        command = commands.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        command.set_defaults(job=job)
        for argument in arguments:
            command.add_argument(argument)
        command.add_argument(
            "--rows", type=int, default=20, help="rows of the result to print"
        )
        command.add_argument(
            "--save", help="write the whole result to this new folder instead"
        )
        command.add_argument("--format", choices=("parquet", "csv"), default="parquet")
        return command

    def add_period(command: argparse.ArgumentParser, flag: str, purpose: str) -> None:
        days = {"nargs": 2, "metavar": ("FIRST", "LAST"), "action": _StorePeriod}
        command.add_argument(flag, help=purpose, **days)

    running = add(run, "query", "data")
    running.add_argument("--output", help="where a job keeps its tables")
    add(profile, "csv")
    reporting = add(report, "export", "output")
    reporting.add_argument("--country", default="Colombia")
    segmenting = add(segments, "export", "output")
    loading = add(ingest, "export", "output")
    loading.add_argument(
        "--strict", action="store_true", help="fail on an unreadable record"
    )
    add(deliveries, "landing", "output")
    watching = add(watch, "landing", "output")
    add(show, "output", "table")
    refreshing = add(dashboard, "data", "output")
    refreshing.add_argument("--churn-days", type=int, default=30)
    summarising = add(summarise, "data", "output")
    ranking = add(percentiles, "output")
    ranking.add_argument(
        "--percents", type=int, nargs="+", default=date_ranges.PERCENTILES
    )
    comparing = add(overlap, "output")
    for flag in ("--audiences", "--others"):
        comparing.add_argument(
            flag, nargs="+", required=True, help="such as rhythm:Salsa"
        )
    alerting = add(alerts, "data", "output")
    alerting.add_argument(
        "--hours", type=float, help="the longest pause; keep it for one output"
    )
    alerting.set_defaults(hours=SILENCE_THRESHOLD / timedelta(hours=1))

    for command in (watching, alerting):
        command.add_argument("--interval", help="such as '1 minute'")
    for command in (running, reporting, segmenting, summarising, ranking):
        add_period(command, "--dates", "analyse only the rows of these days")
    for command in (reporting, segmenting, loading, watching):
        command.add_argument(
            "--date-format", help="a Spark datetime pattern, such as dd/MM/yyyy"
        )
    for command in (running, refreshing):
        command.add_argument(
            "--target", type=float, help="the lowest acceptable click-through"
        )
        for phase in LAUNCH_COMPARISON.phases:
            add_period(command, f"--{phase}", f"the {phase} period of a comparison")
    refreshing.set_defaults(target=CTR_TARGET)
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    queries = discover_queries()
    options = parser.parse_args(arguments)
    if options.command == "list":
        for name, query in queries.items():
            print(f"{name:32}{inspect.getdoc(query)}")
        return
    if options.command == "run":
        if options.query not in queries:
            parser.error(
                f"there is no query named {options.query}; see 'cadencia list'"
            )
        accepted = inspect.signature(queries[options.query]).parameters
        if refused := sorted(_query_options(options).keys() - accepted):
            parser.error(f"{options.query} takes no {' and no '.join(refused)}")
        if options.dates and options.query.startswith("stream_"):
            parser.error("a stream reads all its rows, and takes no dates")

    result = options.job(SparkSession.getActiveSession() or build_session(), options)
    if not options.save:
        result.show(options.rows, truncate=60)
    elif options.format == "csv":
        write_csv(result, options.save)
    else:
        result.write.parquet(options.save)
