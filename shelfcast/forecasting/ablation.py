"""Ablation study measuring how much each input group contributes to forecast accuracy."""

import logging
from functools import partial, reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shelfcast.columns import SERIES_KEYS
from shelfcast.forecasting.baselines import predicted_date
from shelfcast.forecasting.data import Windows
from shelfcast.forecasting.jobs import HOLDOUT, train_runs, training_cache
from shelfcast.forecasting.runs import Model, Run
from shelfcast.forecasting.settings import INPUT_GROUPS, NOTHING_LEFT_OUT, Settings
from shelfcast.plans.series.splits import SplitPlan
from shelfcast.session import run_concurrently
from shelfcast.sources.scratch import materialize, resolve_output_location
from shelfcast.sources.tables import Tables

log = logging.getLogger(__name__)


def forecast_input_ablation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    plan: SplitPlan = HOLDOUT,
    **overrides: Any,
) -> DataFrame:
    """Train a full model and one per excluded input group, and return the six test forecasts with their RMSLE.

    The models are otherwise identical and use the same training and test windows. ``input_ablation.json`` reports the
    number of training series, each model's scores, and their differences from the full model's scores.
    """
    output_location = resolve_output_location(spark, output_dir)
    groups = [NOTHING_LEFT_OUT, *INPUT_GROUPS]
    cache = training_cache(Tables(spark, data_dir), output_location)
    trained_runs = train_runs(
        output_location,
        cache,
        plan,
        [Settings(left_out=group, **overrides) for group in groups],
    )
    inputs = trained_runs[0][1].inputs(cache, Windows.of(plan, "test"))
    inputs = inputs._replace(series=materialize(inputs.series))

    def evaluate_model(run: Run, model: Model) -> tuple[DataFrame, dict[str, float]]:
        saved_df = run.record_test(model.predict(inputs))
        forecast_df = saved_df.select(
            *SERIES_KEYS, "horizon_day", predicted_date(), "target", "prediction"
        )
        rmsle = run.test_metrics.read_document()["overall_rmsle"]
        result = forecast_df.select(
            lit(model.settings.left_out).alias("left_out"),
            "*",
            lit(rmsle).alias("rmsle"),
        )
        return result, {
            "val_rmsle": model.val_metrics["overall_rmsle"],
            "test_rmsle": rmsle,
        }

    forecasts, scores = zip(
        *run_concurrently(
            spark, *[partial(evaluate_model, *pair) for pair in trained_runs]
        )
    )
    gaps = [
        {f"{name}_gap": score - scores[0][name] for name, score in metrics.items()}
        for metrics in scores
    ]
    n_training_windows = trained_runs[0][0].history.read_document()["train_metrics"][0][
        "n_forecasts"
    ]
    report = {
        "n_training_series": n_training_windows // plan.offsets,
        "left_out": {
            group: metrics | gap for group, metrics, gap in zip(groups, scores, gaps)
        },
    }
    (output_location / "input_ablation.json").write_document(report)
    log.info("Input ablation: %s", report)
    return reduce(DataFrame.union, forecasts)
