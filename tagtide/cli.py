"""Load, query and exchange tagged time series with Spark."""

import argparse
import inspect
import json
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tagtide.functions.numbers import is_finite
from tagtide.functions.times import TIME_FORMAT, TimeRange, epoch_ms
from tagtide.jobs.registry import discover_jobs
from tagtide.operators import catalog
from tagtide.operators.shape import TIME_STYLES, style_times
from tagtide.plans import expression_query, series_query
from tagtide.plans.exports import write_json
from tagtide.remote.delivery import deliver_points
from tagtide.remote.fetching import (
    TagSplit,
    fetch_points,
    list_metrics,
    with_time_range,
)
from tagtide.remote.http import HttpStore
from tagtide.remote.mirror import Mirror
from tagtide.remote.sending import NUM_CHUNKS
from tagtide.sources.csv_files import read_csv
from tagtide.sources.frames import FrameMapping
from tagtide.sources.period_tables import read_period_files
from tagtide.store import loads
from tagtide.store import relabel as migration
from tagtide.store.points import Layout, PointStore

Arguments = argparse.Namespace

_JSON_HELP = "write the result to this new folder as documents of metric, tags and dps"
_SPLIT_HELP = "divide each request by a tag, e.g. dc=a|b,c"


def run(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a ready-made job over a folder of input tables."""
    job = discover_jobs()[args.job]
    settings = dict(args.set) | ({"out_dir": args.out_dir} if args.out_dir else {})
    parameters = inspect.signature(job).parameters
    for name, text in settings.items():
        if name not in parameters:
            raise ValueError(
                f"{args.job} has no {name}; it takes {', '.join(parameters)}"
            )
        if parameters[name].annotation in (int, int | None):
            settings[name] = int(text)
        elif parameters[name].annotation == Sequence[str]:
            settings[name] = text.split(",")
    return job(spark, args.data_dir, **settings)


def show_csv(spark: SparkSession, args: Arguments) -> DataFrame:
    """Read CSV files with a header, inferring their types unless a schema is given."""
    return read_csv(spark, args.path, args.schema)


def load_csv(spark: SparkSession, args: Arguments) -> None:
    """Load CSV files into a point store."""
    mapping = FrameMapping(
        time=args.time,
        values=args.values,
        tags=args.tags,
        metric=args.metric_column,
        prefix=args.prefix,
        time_format=args.time_format,
    )
    loads.load_csv(
        args.path, mapping, _open_target_store(spark, args), f"{args.store}/quarantine"
    )


def load_periods(spark: SparkSession, args: Arguments) -> None:
    """Load wide monthly or quarterly CSV files; each file's name becomes its metric."""
    files = read_period_files(spark, args.path)
    loads.load_period_tables(
        files, _open_target_store(spark, args), f"{args.store}/quarantine"
    )


def read(spark: SparkSession, args: Arguments) -> DataFrame:
    """Read stored points by metric, tags and time."""
    store = PointStore.existing(spark, args.store)
    return store.read(args.metric, dict(args.tag), args.start, args.end, args.now)


def query(spark: SparkSession, args: Arguments) -> DataFrame | None:
    """Answer sub-queries like '{"metric": "cpu", "tags": {"dc": "a|b"}, "aggregator": "sum"}'."""
    sub_queries = [series_query.SubQuery.of(each) for each in args.sub_query]
    points = _read_finite_points(spark, args, [each.metric for each in sub_queries])
    answers = series_query.query(points, sub_queries, args.start, args.end, args.now)
    if args.json:
        return write_json(answers, args.json)
    if args.merge:
        return series_query.merge_results(answers, args.times)
    return (series_query.as_series if args.arrays else style_times)(answers, args.times)


def expression(spark: SparkSession, args: Arguments) -> DataFrame | None:
    """Evaluate arithmetic such as 'share=100 * m1 / m2' over operands given as JSON."""
    operands = [expression_query.as_selector(each) for each in args.operand]
    outputs = expression_query.query_expressions(
        _read_finite_points(spark, args, [each.metric for each in operands]),
        operands,
        dict(args.expression),
        aggregator=args.aggregator,
        start=args.start,
        end=args.end,
        now=args.now,
        fill=args.fill,
        downsampler=args.downsample,
        on=args.on,
    )
    if args.single_series:
        totals = expression_query.force_single_series(outputs)
        outputs = totals.withColumn("series_key", lit("{}"))
    if args.json:
        return write_json(outputs.withColumn("metric", col("id")), args.json, by="id")
    return outputs


def suggest(spark: SparkSession, args: Arguments) -> DataFrame:
    """Look up metric names, tag keys or tag values by prefix."""
    points = PointStore.existing(spark, args.store).read()
    return catalog.suggest(points, args.kind, args.prefix, args.limit)


def push(spark: SparkSession, args: Arguments) -> DataFrame:
    """Send stored points to a remote store; run it again with the same receipts to resume."""
    points = _read_finite_points(spark, args)
    sender = HttpStore(args.url).put
    return deliver_points(points, sender, args.receipts, instalments=args.instalments)


def pull(spark: SparkSession, args: Arguments) -> None:
    """Fetch some metrics, or all that it lists, from a remote store into a point store."""
    remote = HttpStore(args.url)
    named = spark.createDataFrame(
        [(name,) for name in set(args.metrics)], "metric string"
    )
    metrics = named if args.metrics else list_metrics(spark, remote.suggest)
    wanted = with_time_range(metrics, TimeRange.of(args.start, args.end, args.now))
    fetched = fetch_points(
        wanted, remote.query, dict(args.tag), args.slice, split=args.split
    )
    _open_target_store(spark, args).upsert(fetched)


def mirror(spark: SparkSession, args: Arguments) -> None:
    """Bring a point store up to date with all metrics of a remote store; run it regularly."""
    start = epoch_ms(args.start, args.now)
    copy = Mirror(
        spark, args.store, start, args.overlap, _open_target_store(spark, args).layout
    )
    copy.catch_up(HttpStore(args.url), epoch_ms(args.end, args.now), args.split)


def relabel(spark: SparkSession, args: Arguments) -> None:
    """Migrate a store by rules like '{"delete": [{"dc": "a"}], "tag_keys": {"Host": "host"}}'."""
    try:
        rules = migration.Relabelling(**args.rules)
    except TypeError as error:
        raise ValueError(f"not a set of rules: {args.rules!r}") from error
    migration.relabel(PointStore.existing(spark, args.store), rules, args.label)


def compact(spark: SparkSession, args: Arguments) -> None:
    """Merge a store's scattered upserts, and print the folders that it no longer needs."""
    store = PointStore.existing(spark, args.store)
    if args.thin_out_before:
        store.thin_out(args.thin_out_before)
    store.table.compact()
    for folder in store.table.obsolete_folders():
        print(folder)


def _read_finite_points(
    spark: SparkSession, args: Arguments, metrics: Sequence[str] | None = None
) -> DataFrame:
    store = PointStore.existing(spark, args.store)
    return store.read(metrics, None, args.start, args.end, args.now).filter(is_finite())


def _open_target_store(spark: SparkSession, args: Arguments) -> PointStore:
    chosen = {
        name: vars(args)[name]
        for name in ("metric_buckets", "span")
        if vars(args)[name]
    }
    return PointStore(spark, args.store, Layout(**chosen) if chosen else None)


def _assignment(text: str) -> tuple[str, str]:
    name, equals, value = text.partition("=")
    if not equals:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    return name, value


def _tag_split(text: str) -> TagSplit:
    key, groups = _assignment(text)
    return TagSplit(key, groups.split(","))


def _add_time_range_args(parser: argparse.ArgumentParser, start: str | None) -> None:
    bound = "an ISO time, an epoch, 'now' or e.g. '6h-ago'"
    parser.add_argument("--start", default=start, help=bound)
    parser.add_argument("--end", default="now" if start else None, help=bound)
    parser.add_argument(
        "--now", type=epoch_ms, default="now", help="what relative times count from"
    )


def _add_tag_filter_args(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--tag", type=_assignment, action="append", default=[], help="e.g. dc=a|b"
    )


def _add_target_args(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("store")
    parser.add_argument(
        "--metric-buckets", type=int, help="for a new store: folders that metrics share"
    )
    parser.add_argument(
        "--span", help="for a new store: time per folder, e.g. 1d or year"
    )


def _add_loading_commands(command: Callable[..., argparse.ArgumentParser]) -> None:
    command(show_csv, "path").add_argument(
        "--schema", help="e.g. 'year int, make string'"
    )

    parser = command(load_csv, "path")
    _add_target_args(parser)
    parser.add_argument("--time", required=True, help="the time column")
    parser.add_argument("--values", nargs="+", required=True, help="the value columns")
    parser.add_argument("--tags", nargs="+", default=[], help="the tag columns")
    parser.add_argument(
        "--metric-column", help="for long tables, the column that names the metric"
    )
    parser.add_argument("--prefix", default="", help="put before every metric name")
    parser.add_argument("--time-format", default=TIME_FORMAT)

    _add_target_args(command(load_periods, "path"))
    command(compact, "store").add_argument(
        "--thin-out-before", help="keep only hourly means before this time"
    )

    parser = command(relabel, "store")
    parser.add_argument("rules", type=json.loads)
    parser.add_argument(
        "--label", help="a name under which the migration runs only once"
    )


def _add_query_commands(command: Callable[..., argparse.ArgumentParser]) -> None:
    parser = command(read, "store")
    parser.add_argument("--metric")
    _add_tag_filter_args(parser)
    _add_time_range_args(parser, None)

    parser = command(query, "store")
    parser.add_argument("sub_query", type=json.loads, nargs="+")
    form = parser.add_mutually_exclusive_group()
    form.add_argument(
        "--merge", action="store_true", help="add all result series into one"
    )
    form.add_argument(
        "--arrays", action="store_true", help="give one row per result series"
    )
    form.add_argument("--json", help=_JSON_HELP)
    parser.add_argument("--times", choices=TIME_STYLES, default="datetime")
    _add_time_range_args(parser, series_query.DEFAULT_START)

    parser = command(expression, "store")
    parser.add_argument("expression", type=_assignment, nargs="+")
    parser.add_argument("--operand", type=json.loads, action="append", required=True)
    parser.add_argument("--aggregator", default="sum")
    parser.add_argument(
        "--fill", default=expression_query.DEFAULT_FILL, help="a number, nan or null"
    )
    parser.add_argument("--downsample", nargs="+", help="INTERVAL AGGREGATOR [FILL]")
    parser.add_argument("--on", nargs="+", help="the tags on which operands match")
    parser.add_argument(
        "--single-series", action="store_true", help="add up each output's series"
    )
    parser.add_argument("--json", help=_JSON_HELP)
    _add_time_range_args(parser, expression_query.DEFAULT_START)

    parser = command(suggest, "store")
    parser.add_argument("--kind", choices=catalog.NAME_KINDS, default="metrics")
    parser.add_argument("--prefix", default="")
    parser.add_argument("--limit", type=int, default=catalog.SUGGESTION_LIMIT)


def _add_remote_commands(command: Callable[..., argparse.ArgumentParser]) -> None:
    parser = command(push, "store", "url", "receipts")
    parser.add_argument(
        "--instalments",
        type=int,
        default=NUM_CHUNKS,
        help="how often to save the progress",
    )
    _add_time_range_args(parser, None)

    parser = command(mirror, "url")
    _add_target_args(parser)
    parser.add_argument(
        "--overlap", default="1h", help="how far to go back behind the last run"
    )
    parser.add_argument("--split", type=_tag_split, help=_SPLIT_HELP)
    _add_time_range_args(parser, "1w-ago")

    parser = command(pull, "url")
    _add_target_args(parser)
    parser.add_argument("metrics", nargs="*")
    parser.add_argument("--split", type=_tag_split, help=_SPLIT_HELP)
    _add_tag_filter_args(parser)
    parser.add_argument("--slice", default="1h", help="the time covered by one request")
    _add_time_range_args(parser, series_query.DEFAULT_START)


def build_parser() -> argparse.ArgumentParser:
    """The parser of all commands; each sets ``action`` to the function that carries it out."""
    parser = argparse.ArgumentParser(prog="tagtide", description=__doc__)
    parser.add_argument(
        "--output",
        help="save the result in this new Parquet folder instead of showing it",
    )
    commands = parser.add_subparsers(required=True, dest="command")

    def command(action: Callable, *positional: str) -> argparse.ArgumentParser:
        name = action.__name__.replace("_", "-")
        added = commands.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        added.set_defaults(action=action)
        for argument in positional:
            added.add_argument(argument)
        return added

    commands.add_parser("jobs", help="List the ready-made jobs.")
    runner = command(run)
    runner.add_argument("job", choices=discover_jobs(), metavar="job")
    runner.add_argument("data_dir")
    runner.add_argument("--out-dir", help="where the job keeps its tables")
    runner.add_argument(
        "--set", type=_assignment, action="append", default=[], help="e.g. now=now"
    )
    _add_loading_commands(command)
    _add_query_commands(command)
    _add_remote_commands(command)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Carry out one command. Cluster settings come from Spark's own configuration."""
    parser = build_parser()
    args = parser.parse_args(argv)
    if args.command == "jobs":
        for name, job in discover_jobs().items():
            print(f"{name:31}{inspect.getdoc(job).splitlines()[0]}")
        return
    builder = SparkSession.builder.appName("tagtide").config(
        "spark.sql.session.timeZone", "UTC"
    )
    spark = SparkSession.getActiveSession() or builder.getOrCreate()
    try:
        result = args.action(spark, args)
    except ValueError as error:
        parser.error(str(error))
    if result is not None and args.output:
        result.write.parquet(args.output)
    elif result is not None:
        result.show(truncate=80)
