"""The command line. The commands of a forecasting project share a work folder."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date
from typing import Any, get_type_hints

from pyspark.sql import DataFrame, SparkSession

from shelfcast.catalog import discover_queries, parse_parameters
from shelfcast.forecasting import jobs
from shelfcast.forecasting.review import analyse_run, rank_runs
from shelfcast.forecasting.runs import Run
from shelfcast.forecasting.settings import MODEL_TYPES, Settings
from shelfcast.forecasting.workflow import STAGES, raw_files_to_leaderboard
from shelfcast.operators.forecast_metrics import compute_forecast_metrics
from shelfcast.plans.features.table import feature_table_build
from shelfcast.plans.series.cache import SeriesCache
from shelfcast.plans.series.splits import SplitPlan
from shelfcast.session import create_session
from shelfcast.sources.csv_files import read_csv, write_csv
from shelfcast.sources.location import Location
from shelfcast.streaming.sinks import Pace

Options = argparse.Namespace


def _write_csv(target: Location, rows: DataFrame) -> DataFrame:
    if any(kind.startswith("array") for _, kind in rows.dtypes):
        raise ValueError(
            "This result holds arrays, which CSV cannot. Choose another format."
        )
    write_csv(rows, target)
    return read_csv(target, rows.schema)


_WRITERS = {
    "parquet": Location.write_table,
    "json": Location.write_json_lines,
    "csv": _write_csv,
}


def query(spark: SparkSession, options: Options) -> DataFrame:
    """Run any query or job by name."""
    function = discover_queries()[options.name]
    offered = {
        "output_dir": options.output_dir,
        "pace": Pace(options.files_per_batch, options.every),
    }
    accepted = {
        name: value
        for name, value in offered.items()
        if name in inspect.signature(function).parameters
    }
    result = function(
        spark, options.data_dir, **accepted, **parse_parameters(function, options.set)
    )
    if not options.output_dir:
        return result
    return _WRITERS[options.format](
        Location(spark, options.output_dir) / f"{options.name}.{options.format}", result
    )


def features(spark: SparkSession, options: Options) -> DataFrame:
    """Build the train and test feature tables from the raw sources."""
    target = Location(spark, options.work_dir) / "features"
    return (
        feature_table_build(spark, options.data_dir, target.path)
        .groupBy("split")
        .count()
    )


def prepare(spark: SparkSession, options: Options) -> DataFrame:
    """Turn the saved feature tables into the series cache."""
    folder = Location(spark, options.work_dir)
    return SeriesCache.prepare(folder / "features", folder / "cache").describe()


def describe(spark: SparkSession, options: Options) -> DataFrame:
    """Show the shapes and value ranges of the series cache."""
    return SeriesCache(Location(spark, options.work_dir) / "cache").describe()


def train(spark: SparkSession, options: Options) -> DataFrame:
    """Train a model from the series cache and test it."""
    folder = Location(spark, options.work_dir)
    settings = Settings(options.model_type, **_get_setting_overrides(options))
    plan = SplitPlan.ending_at(options.start)
    _, cells = jobs.train_and_test(
        folder, SeriesCache(folder / "cache"), plan, settings, options.name
    )
    return compute_forecast_metrics(cells, []).drop("per_day_rmsle")


def tune(spark: SparkSession, options: Options) -> DataFrame:
    """Compare settings of a model type on the validation window."""
    limits = {
        "epochs": options.epochs,
        "patience": options.patience,
        "plan": SplitPlan.ending_at(options.start),
    }
    return jobs.hyperparameter_search(
        spark, options.data_dir, options.work_dir, options.model_type, **limits
    )


def predict(spark: SparkSession, options: Options) -> DataFrame:
    """Forecast and score the test window with a saved model."""
    folder = Location(spark, options.work_dir)
    plan = SplitPlan.ending_at(options.start)
    cells = jobs.predict_from_saved(
        folder, SeriesCache(folder / "cache"), plan, options.run
    )
    return compute_forecast_metrics(cells, []).drop("per_day_rmsle")


def evaluate(spark: SparkSession, options: Options) -> DataFrame:
    """Test and rank all saved models, or analyse the errors of one run."""
    if options.run:
        return analyse_run(Run(Location(spark, options.run)))
    folder = Location(spark, options.work_dir)
    plan = SplitPlan.ending_at(options.start)
    return (
        rank_runs(folder / "runs", SeriesCache(folder / "cache"), plan)
        .orderBy("rank")
        .drop("run_id")
    )


def submit(spark: SparkSession, options: Options) -> DataFrame:
    """Train on all booked days and forecast the test rows."""
    chosen = {
        "start": options.start,
        "model_type": options.model_type,
        **_get_setting_overrides(options),
    }
    return jobs.submission_forecast(spark, options.data_dir, options.work_dir, **chosen)


def workflow(spark: SparkSession, options: Options) -> DataFrame:
    """Run every unfinished stage from raw sources to the leaderboard, or a single one."""
    plan = SplitPlan.ending_at(options.start)
    return raw_files_to_leaderboard(
        spark, options.data_dir, options.work_dir, options.stage, plan
    )


def _get_setting_overrides(options: Options) -> dict[str, Any]:
    given = {
        field.name: getattr(options, field.name)
        for field in fields(Settings)
        if field.name != "model_type"
    }
    return {name: value for name, value in given.items() if value is not None}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "shelfcast", description="Retail demand analytics and forecasting on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the queries and jobs.")
    commands = {}
    for command in (
        query,
        features,
        prepare,
        describe,
        train,
        tune,
        predict,
        evaluate,
        submit,
        workflow,
    ):
        commands[command] = subparsers.add_parser(
            command.__name__, help=command.__doc__, description=command.__doc__
        )
        commands[command].set_defaults(run_command=command)

    def option(users: Sequence[Callable], *names: str, **details: Any) -> None:
        for user in users:
            commands[user].add_argument(*names, **details)

    option(
        [query],
        "name",
        choices=discover_queries(),
        metavar="NAME",
        help="see the command 'list'",
    )
    option(
        [query, features, tune, submit, workflow],
        "--data-dir",
        required=True,
        help="folder of the input tables",
    )
    option(
        list(commands)[1:],
        "--work-dir",
        required=True,
        help="folder of features, cache and runs",
    )
    option(
        list(commands),
        "--rows",
        type=int,
        default=25,
        help="rows of the result to print",
    )
    option(
        [query],
        "--output-dir",
        help="where the result and whatever the job saves are kept",
    )
    option(
        [query],
        "--format",
        choices=_WRITERS,
        default="parquet",
        help="of the saved result",
    )
    option(
        [query],
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter of the query",
    )
    option(
        [query],
        "--files-per-batch",
        type=int,
        help="for streams: the most files in a micro-batch",
    )
    option(
        [query],
        "--every",
        help="for streams: keep running at this interval, such as '1 minute'",
    )
    option(
        [train, tune, submit],
        "--model-type",
        choices=MODEL_TYPES,
        default=MODEL_TYPES[0],
    )
    option([train], "--name", help="name of the run; an existing one is continued")
    option([predict, evaluate], "--run", help="folder of one saved run")
    option([workflow], "--stage", choices=STAGES)
    option([tune], "--epochs", type=int, default=jobs.TRIAL_EPOCHS)
    option([tune], "--patience", type=int, default=jobs.TRIAL_PATIENCE)
    first_day = {
        "type": date.fromisoformat,
        "help": "first forecast day (default: %(default)s)",
    }
    option(
        [train, tune, predict, evaluate, workflow],
        "--start",
        default=jobs.HOLDOUT.test_start,
        **first_day,
    )
    option([submit], "--start", default=jobs.SUBMISSION_START, **first_day)
    for name, kind in get_type_hints(Settings).items():
        if name != "model_type":
            option([train, submit], f"--{name.replace('_', '-')}", type=kind)
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    options = _build_parser().parse_args(arguments)
    if options.command == "list":
        for name, function in discover_queries().items():
            print(f"{name:32} {inspect.getdoc(function).splitlines()[0]}")
        return 0

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("shelfcast").setLevel(logging.INFO)
    try:
        options.run_command(create_session(), options).show(options.rows, truncate=48)
    except (FileNotFoundError, ValueError) as problem:
        print(f"shelfcast: {problem}", file=sys.stderr)
        return 1
    return 0
