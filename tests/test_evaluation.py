import json
import math
from collections import Counter
from datetime import UTC, datetime
from pathlib import Path

import numpy as np
import pytest

from shelfcast.plans.evaluation import (
    duckdb_sql,
    error_analysis,
    leaderboard,
    learning_curves,
    run_logs,
    scoring,
)
from shelfcast.sources.location import Location
from shelfcast.sources.tables import Tables
from tests.support import assert_matches_sql, run_sql, write_tables

QUERIES = {
    run_logs.saved_run_scan: duckdb_sql.SAVED_RUN_CATALOGUE,
    run_logs.epoch_summary: duckdb_sql.EPOCH_SUMMARY,
    run_logs.early_stopping_replay: duckdb_sql.EARLY_STOPPING_REPLAY,
    learning_curves.training_curves: duckdb_sql.TRAINING_CURVES,
    learning_curves.last_epoch_horizon_errors: duckdb_sql.LAST_EPOCH_HORIZON_ERRORS,
    learning_curves.best_epoch_metrics: duckdb_sql.BEST_EPOCH_METRICS,
    learning_curves.learning_rate_schedule: duckdb_sql.LEARNING_RATE_SCHEDULE,
    scoring.run_test_metrics: duckdb_sql.RUN_TEST_METRICS,
    scoring.unscorable_forecasts: duckdb_sql.UNSCORABLE_FORECASTS,
    scoring.errors_by_series: duckdb_sql.ERRORS_BY_SERIES,
    error_analysis.run_error_analysis: duckdb_sql.RUN_ERROR_ANALYSIS,
    error_analysis.errors_by_horizon_day: duckdb_sql.ERRORS_BY_HORIZON_DAY,
    error_analysis.error_box_summary: duckdb_sql.ERROR_BOX_SUMMARY,
    error_analysis.error_histogram: duckdb_sql.ERROR_HISTOGRAM,
    leaderboard.model_leaderboard: duckdb_sql.MODEL_LEADERBOARD,
    leaderboard.model_type_summary: duckdb_sql.MODEL_TYPE_SUMMARY,
}


def read_json_records(directory: Path) -> list[dict]:
    return [
        json.loads(line)
        for part_file in directory.glob("*.json")
        for line in part_file.read_text().splitlines()
    ]


@pytest.mark.parametrize("query", QUERIES)
def test_matches_reference_sql(outcomes, data_dir, query):
    assert_matches_sql(outcomes[query].result(), QUERIES[query], data_dir)


def test_config_must_be_a_single_json_object(spark, odd_dir):
    statuses = {
        row.run_name: row.status
        for row in run_logs.saved_run_scan(spark, odd_dir).collect()
    }
    assert statuses == {
        **dict.fromkeys(["first", "no epochs", "falling"], "ok"),
        **dict.fromkeys(
            ["cut off", "blank", "a list", "two objects", "bare null"], "broken"
        ),
        "absent": "missing",
    }


def test_trailing_content_after_json_object_marks_run_as_broken(spark, tmp_path):
    # Synthetic suffixes that make the JSON malformed.
    suffixes = [
        ', "seed": 42',
        ',"closed":true} junk',
        ',{"_seal":"0"}]}',
        '],"more":[{}',
        "]}",
        ",",
        " null",
    ]
    logged_values = {"losses": [math.nan], "metrics": [{"overall_rmsle": 0.5}]}
    history = {
        f"{split}_{kind}": values
        for split in ("train", "val")
        for kind, values in logged_values.items()
    }
    valid_json = json.dumps({"lr": 0.2, "limit": math.inf, **history}, indent=1)
    saved_at = datetime(2017, 8, 20, tzinfo=UTC)
    runs = [
        (run_id, "run", saved_at, valid_json + suffix, valid_json + suffix)
        for run_id, suffix in enumerate(["", *suffixes])
    ]
    data_dir = write_tables(tmp_path, model_runs=runs)

    scanned_runs = run_logs.saved_run_scan(spark, data_dir).orderBy("run_id").collect()
    assert [(row.status, row.is_latest) for row in scanned_runs] == [
        ("ok", True),
        *[("broken", False)] * len(suffixes),
    ]
    assert [
        row.run_id for row in run_logs.epoch_summary(spark, data_dir).collect()
    ] == [0]


def test_ties_and_missing_scores_count_towards_early_stopping_patience(spark, odd_dir):
    replays = {
        row.run_id: row[1:]
        for row in run_logs.early_stopping_replay(spark, odd_dir).collect()
    }
    assert replays[1] == (8, 7, 2, 0.7, 5)
    assert replays[2] == (6, 5, None, None, 5)
    assert replays[10] == (5, None, 4, 0.5, 1)


def test_learning_rate_halves_every_three_epochs_without_improvement(spark, tmp_path):
    scores = [0.9, 0.89999, 0.95, None, 0.9, 0.9, 0.9, 0.5]
    history = json.dumps(
        {"val_metrics": [{"overall_rmsle": score} for score in scores]}
    )
    data_dir = write_tables(
        tmp_path,
        model_runs=[
            (1, "run", datetime(2017, 8, 20, tzinfo=UTC), '{"lr": 0.8}', history)
        ],
    )
    schedule = (
        learning_curves.learning_rate_schedule(spark, data_dir)
        .orderBy("epoch")
        .collect()
    )
    assert [row.lr for row in schedule] == [0.8, 0.8, 0.8, 0.8, 0.4, 0.4, 0.4, 0.2]


def test_writes_metrics_and_skipped_forecasts(spark, odd_dir, tmp_path):
    scoring.run_test_metrics(spark, odd_dir, str(tmp_path))
    error_analysis.run_error_analysis(spark, odd_dir, str(tmp_path))
    r2_by_run = {
        record["run_id"]: record["overall_r2"]
        for record in read_json_records(tmp_path / "test_metrics")
    }
    reason_counts = Counter(
        record["reason"] for record in read_json_records(tmp_path / "unscorable")
    )

    assert (r2_by_run[2], r2_by_run[7]) == (1.0, 0.0)
    assert reason_counts == {"no predictions": 1, "wrong length": 3, "not finite": 4}
    assert [
        len(record["errors_by_day"])
        for record in read_json_records(tmp_path / "error_analysis")
    ] == [16] * len(r2_by_run)


def test_retains_all_evaluations_and_ranks_latest_without_rescoring(
    spark, odd_dir, sample_dir, tmp_path
):
    for data_dir in (sample_dir, odd_dir):
        leaderboard.model_leaderboard(spark, data_dir, str(tmp_path))
    leaderboard_df = leaderboard.publish_leaderboard(Location(spark, str(tmp_path)))
    part_files = sorted((tmp_path / "leaderboard.csv").glob("*.csv"))
    ranks = [
        int(line.split(",")[1])
        for part_file in part_files
        for line in part_file.read_text().splitlines()[1:]
    ]

    assert_matches_sql(leaderboard_df, duckdb_sql.MODEL_LEADERBOARD, odd_dir)
    assert ranks == list(range(1, leaderboard_df.count() + 1))
    assert len(list(tmp_path.glob("results_2*"))) == 2
    assert len(read_json_records(tmp_path / "skipped_runs")) == 6


def test_residual_sample_is_uniform_subset_of_scored_cells(spark, sample_dir):
    join_keys = [*scoring.FORECAST_KEY, "horizon_day"]
    sample_size = 200
    scored_df = scoring.read_scored_forecasts(Tables(spark, sample_dir))
    cells_pdf = run_sql(duckdb_sql.SCORED_CELLS, sample_dir).to_pandas()
    sample_pdf = (
        error_analysis.sampled_cells(scored_df, sample_size)
        .toPandas()
        .merge(cells_pdf, on=join_keys, validate="1:1")
    )

    assert (
        sample_pdf.groupby("run_id")
        .size()
        .equals(cells_pdf.groupby("run_id").size().clip(upper=sample_size))
    )
    assert np.allclose(sample_pdf.log_error_x, sample_pdf.log_error_y)
    assert (
        sample_pdf.horizon_day.value_counts() - len(sample_pdf) / 16
    ).abs().max() < 4 * math.sqrt(len(sample_pdf) / 16)


def test_residual_sample_is_capped_at_5000_cells_per_run(spark, larger_sample_dir):
    sample_sizes = dict(
        error_analysis.residual_sample(spark, larger_sample_dir)
        .groupBy("run_id")
        .count()
        .collect()
    )
    cell_counts = Counter(
        run_sql(duckdb_sql.SCORED_CELLS, larger_sample_dir)["run_id"].to_pylist()
    )
    assert max(cell_counts.values()) > 5_000
    assert sample_sizes == {
        run_id: min(count, 5_000) for run_id, count in cell_counts.items()
    }


def test_residual_sample_is_determined_by_seed(spark, larger_sample_dir):
    first_df, same_seed_df, other_seed_df = (
        error_analysis.residual_sample(spark, larger_sample_dir, seed)
        for seed in (1, 1, 2)
    )
    assert (
        first_df.exceptAll(same_seed_df).isEmpty()
        and not first_df.exceptAll(other_seed_df).isEmpty()
    )


def test_curve_sample_is_uniform_subset_of_scored_forecasts(spark, larger_sample_dir):
    join_keys = scoring.FORECAST_KEY
    forecasts_pdf = (
        run_sql(duckdb_sql.ERRORS_BY_SERIES, larger_sample_dir)
        .to_pandas()
        .sort_values(join_keys)
    )
    by_run = forecasts_pdf.groupby("run_id")
    forecasts_pdf["place"] = (by_run.cumcount() + 0.5) / by_run.rmsle.transform("size")
    sample_pdf = error_analysis.forecast_curve_sample(
        spark, larger_sample_dir
    ).toPandas()
    sample_pdf = sample_pdf.merge(forecasts_pdf, on=join_keys, validate="1:1")

    assert sample_pdf.groupby("run_id").size().equals(by_run.size().clip(upper=5))
    assert np.allclose(sample_pdf.rmsle_x, sample_pdf.rmsle_y)
    assert abs(sample_pdf.place.mean() - 0.5) < 1 / math.sqrt(len(sample_pdf))
