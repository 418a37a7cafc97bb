"""Evaluating the runs trained here with the same jobs that evaluate runs trained elsewhere."""

import logging
from collections.abc import Callable
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    element_at,
    sort_array,
    split,
    struct,
    when,
    xxhash64,
)

from shelfcast.forecasting.runs import CELL_SCHEMA, NoSavedModelError, Run
from shelfcast.plans.evaluation import error_analysis
from shelfcast.plans.evaluation.leaderboard import evaluate_runs, publish_leaderboard
from shelfcast.plans.evaluation.run_logs import RESULTS_FOLDER
from shelfcast.plans.evaluation.scoring import WINDOW_KEY
from shelfcast.plans.series.cache import SeriesCache
from shelfcast.plans.series.splits import SplitPlan
from shelfcast.session import run_concurrently
from shelfcast.sources.location import Location
from shelfcast.sources.scratch import materialize

log = logging.getLogger(__name__)

_ANALYSES = [
    error_analysis.error_statistics,
    error_analysis.error_growth,
    error_analysis.error_boxes,
    error_analysis.error_bins,
    error_analysis.sampled_cells,
    error_analysis.sampled_curves,
]


def _run_name(levels_up: int) -> Column:
    return element_at(split("_metadata.file_path", "/"), -1 - levels_up)


def read_run_logs(runs: Location) -> DataFrame:
    """The run folders in ``runs`` in the layout of the table ``model_runs``."""
    documents = runs.spark.read.text(
        (runs / "*" / "{config,history}.json").path, wholetext=True
    )
    texts = [
        F.max(when(col("_metadata.file_name") == f"{kind}.json", col("value"))).alias(
            f"{kind}_json"
        )
        for kind in ("config", "history")
    ]
    folders = documents.groupBy(
        xxhash64(_run_name(1)).alias("run_id"), _run_name(1).alias("run_name")
    )
    return folders.agg(
        F.max("_metadata.file_modification_time").alias("saved_at"), *texts
    )


def read_saved_forecasts(spark: SparkSession, *paths: str) -> DataFrame:
    """The test forecasts that runs have saved at ``paths``, with their targets."""
    days = sort_array(collect_list(struct("horizon_day", "prediction", "target")))
    return (
        spark.read.schema(CELL_SCHEMA)
        .parquet(*paths)
        .groupBy(xxhash64(_run_name(2)).alias("run_id"), *WINDOW_KEY)
        .agg(days["prediction"].alias("predictions"), days["target"].alias("targets"))
    )


def rank_runs(runs: Location, cache: SeriesCache, plan: SplitPlan) -> DataFrame:
    """Test every model saved in ``runs`` on the plan's test window and rank them. Unreadable ones are skipped.

    The results and the leaderboard are saved beside the runs, under ``evaluation_results``.
    """

    def retest(run: Run) -> str | None:
        try:
            model = run.load_model()
        except (
            AnalysisException,
            FileNotFoundError,
            KeyError,
            TypeError,
            ValueError,
        ) as problem:
            log.warning(
                "Skipping %s, whose model cannot be read: %r", run.folder, problem
            )
            return None
        run.test(model, cache, plan)
        return run.test_forecast.path

    tests = run_concurrently(
        runs.spark, *[partial(retest, run) for run in Run.all_trained(runs)], at_once=3
    )
    if not any(tests):
        raise NoSavedModelError(f"No run in {runs} has a readable model.")
    evaluate_runs(
        read_run_logs(runs),
        read_saved_forecasts(runs.spark, *filter(None, tests)),
        runs / RESULTS_FOLDER,
    )
    return publish_leaderboard(runs / RESULTS_FOLDER)


def analyse_run(run: Run) -> DataFrame:
    """Save the data of all error charts as JSON under the run's ``analysis``, and return its error statistics."""
    if not run.test_forecast.exists():
        raise FileNotFoundError(
            f"{run.folder} has no test forecast. Apply its model first."
        )
    scored = materialize(read_saved_forecasts(run.folder.spark, run.test_forecast.path))

    def save(analysis: Callable[[DataFrame], DataFrame]) -> DataFrame:
        return (run.folder / "analysis" / analysis.__name__).write_json_lines(
            analysis(scored)
        )

    statistics, *_ = run_concurrently(
        run.folder.spark, *[partial(save, analysis) for analysis in _ANALYSES]
    )
    return statistics.drop("run_id", "errors_by_day")
