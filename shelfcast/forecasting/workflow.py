"""Resumable multi-stage workflow from raw sources to a model leaderboard."""

import logging
import uuid
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit

from shelfcast.columns import HISTORY_DAYS, HORIZON_DAYS
from shelfcast.forecasting.data import Windows, series_with_starts
from shelfcast.forecasting.jobs import HOLDOUT, train_run
from shelfcast.forecasting.runs import Run
from shelfcast.forecasting.settings import MODEL_TYPES, Settings
from shelfcast.operators.forecast_metrics import compute_forecast_metrics
from shelfcast.operators.ranking import top
from shelfcast.plans.features.table import feature_table_build
from shelfcast.plans.series.cache import SeriesCache
from shelfcast.plans.series.samples import slice_windows, validate_windows
from shelfcast.plans.series.splits import SPLITS, SplitPlan
from shelfcast.session import run_concurrently
from shelfcast.sources.csv_files import read_csv, write_csv
from shelfcast.sources.location import Location
from shelfcast.sources.schemas import create_small_df
from shelfcast.sources.scratch import resolve_output_location

log = logging.getLogger(__name__)

STAGES = ["features", "cache", "validation", *MODEL_TYPES, "leaderboard"]

_LEADERBOARD_SCHEMA = """
    model string, rank int, n_cells bigint, mean_target double, overall_rmsle double, public_rmsle double,
    private_rmsle double
"""


class Workflow:
    """Runs the stages from raw sources to the leaderboard. Stages share data only through their outputs in ``folder``.

    Each stage writes a status file (its receipt) recording the attempt ID of the upstream stage. A stage counts as
    finished only while that attempt is still current, so rerunning a stage invalidates all downstream stages.
    """

    def __init__(self, data_dir: str, folder: Location, plan: SplitPlan = HOLDOUT):
        self.data_dir = data_dir
        self.folder = folder
        self.plan = plan
        self._work = {
            "features": lambda: feature_table_build(
                folder.spark, data_dir, (folder / "features").path
            ),
            "cache": lambda: SeriesCache.prepare(folder / "features", folder / "cache"),
            "validation": self._validate_samples,
            **{
                model_type: partial(self._train, model_type)
                for model_type in MODEL_TYPES
            },
            "leaderboard": self._rank_models,
        }

    def run_unfinished(self) -> None:
        for stage in STAGES:
            if self.is_finished(stage):
                log.info("Reusing the finished stage %s", stage)
            else:
                self.run_stage(stage)

    def run_stage(self, stage: str) -> None:
        """Run one stage, even if it has already finished. An interrupted attempt is resumed."""
        previous = self._previous(stage)
        if previous and not self.is_finished(previous):
            raise ValueError(
                f"The stage {stage} needs the stage {previous} to be finished first."
            )
        status = self._receipt(stage)
        upstream_id = self._basis(stage)
        if status.get("finished") or status.get("basis") != upstream_id:
            status = {"attempt": uuid.uuid4().hex[:12], "basis": upstream_id}
        self._receipt_file(stage).write_document({**status, "finished": False})
        self._work[stage]()
        self._receipt_file(stage).write_document({**status, "finished": True})

    def is_finished(self, stage: str) -> bool:
        status = self._receipt(stage)
        previous = self._previous(stage)
        is_up_to_date = status.get("finished", False) and status[
            "basis"
        ] == self._basis(stage)
        return is_up_to_date and (previous is None or self.is_finished(previous))

    def leaderboard(self) -> DataFrame:
        """Return the saved leaderboard, or an empty DataFrame if that stage is unfinished or stale."""
        if not self.is_finished("leaderboard"):
            return create_small_df(self.folder.spark, [], _LEADERBOARD_SCHEMA)
        return read_csv(self.folder / "leaderboard.csv", _LEADERBOARD_SCHEMA)

    def _cache(self) -> SeriesCache:
        return SeriesCache(self.folder / "cache")

    def _validate_samples(self) -> None:
        self.plan.require_no_leakage()
        cache = self._cache()
        day_range = self.plan.days(HISTORY_DAYS)
        series = series_with_starts(
            cache, [Windows.of(self.plan, split) for split in SPLITS], day_range
        )
        samples = validate_windows(
            slice_windows(series.withColumn("pred_start", explode("starts")), day_range)
        )
        counts = dict(samples.groupBy("split").count().collect())
        if len(counts) < len(SPLITS):
            raise ValueError(f"Every split needs samples, but there are only {counts}.")
        (self.folder / "sample_counts.json").write_document(counts)

    def _run_name(self, model_type: str) -> str:
        return f"{model_type}_{self._receipt(model_type)['attempt']}"

    def _train(self, model_type: str) -> None:
        train_run(
            self.folder,
            self._cache(),
            self.plan,
            Settings(model_type),
            self._run_name(model_type),
        )

    def _score(self, model_type: str) -> DataFrame:
        run = Run(self.folder / "runs" / self._run_name(model_type))
        forecast_df = run.test(run.load_model(), self._cache(), self.plan)
        return forecast_df.select(
            lit(model_type).alias("model"), "horizon_day", "prediction", "target"
        )

    def _rank_models(self) -> None:
        forecasts = run_concurrently(
            self.folder.spark,
            *[partial(self._score, model_type) for model_type in MODEL_TYPES],
        )
        ranked_df = top(
            compute_forecast_metrics(reduce(DataFrame.union, forecasts), ["model"]),
            len(forecasts),
            ["overall_rmsle", "model"],
        )
        n_cells = (HORIZON_DAYS * col("n_forecasts")).alias("n_cells")
        ranked_df = ranked_df.select(
            "model",
            "rank",
            n_cells,
            "mean_target",
            "overall_rmsle",
            "public_rmsle",
            "private_rmsle",
        )
        write_csv(ranked_df, self.folder / "leaderboard.csv")

    @staticmethod
    def _previous(stage: str) -> str | None:
        if stage not in STAGES:
            raise ValueError(
                f"Unknown stage {stage!r}. Choose one of {', '.join(STAGES)}."
            )
        return [None, *STAGES][STAGES.index(stage)]

    def _basis(self, stage: str) -> str | None:
        previous = self._previous(stage)
        return self._receipt(previous).get("attempt") if previous else self.data_dir

    def _receipt_file(self, stage: str) -> Location:
        return self.folder / "stages" / f"{stage}.json"

    def _receipt(self, stage: str) -> dict:
        return (
            self._receipt_file(stage).read_document()
            if self._receipt_file(stage).exists()
            else {}
        )


def raw_files_to_leaderboard(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    stage: str | None = None,
    plan: SplitPlan = HOLDOUT,
) -> DataFrame:
    """Build the features and cache, validate samples, train both regression models and rank them on the test window.

    Stages already finished in ``output_dir`` are reused. If ``stage`` is given, only that stage is run.
    """
    workflow = Workflow(str(data_dir), resolve_output_location(spark, output_dir), plan)
    if stage:
        workflow.run_stage(stage)
    else:
        workflow.run_unfinished()
    return workflow.leaderboard()
