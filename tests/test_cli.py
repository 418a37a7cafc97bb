import json
from pathlib import Path

import pytest

from shelfcast.catalog import discover_queries
from shelfcast.cli import main


@pytest.mark.parametrize(
    ("name", "assignment", "message"),
    [
        ("split_leakage_check", "strict=true", "share 15 target days"),
        ("active_series", "plan=weekly", "'weekly' is no SplitPlan"),
    ],
)
def test_rejected_query_exits_with_error_message(
    spark, odd_dir, capsys, name, assignment, message
):
    assert main(["query", name, "--data-dir", odd_dir, "--set", assignment]) == 1
    assert message in capsys.readouterr().err


def test_readme_lists_every_query():
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    assert [name for name in discover_queries() if f"| `{name}` |" not in readme] == []


def test_end_to_end_pipeline_from_features_to_error_analysis(
    spark, sample_dir, tmp_path, capsys
):
    def run_cli(*args: str) -> int:
        return main([*args, "--work-dir", str(tmp_path)])

    assert run_cli("train") == 1 and "Prepare it first" in capsys.readouterr().err
    assert run_cli("features", "--data-dir", sample_dir) == run_cli("prepare") == 0
    assert run_cli("predict") == run_cli("evaluate") == 1
    assert run_cli("train", "--name", "line", "--epochs", "1") == 0
    assert (
        run_cli(
            "train",
            "--name",
            "daily",
            "--model-type",
            "autoregressive",
            "--epochs",
            "1",
            "--left-out",
            "oil",
        )
        == 0
    )

    metrics_path = tmp_path / "runs" / "daily" / "test_metrics.json"
    initial_rmsle = json.loads(metrics_path.read_text())["overall_rmsle"]
    assert run_cli("predict", "--start", "2017-07-31") == 0
    assert 0 < json.loads(metrics_path.read_text())["overall_rmsle"] != initial_rmsle

    (tmp_path / "runs" / "damaged").mkdir()
    # Simulate a truncated model file.
    (tmp_path / "runs" / "damaged" / "best_model.json").write_text('{"epoch": 3, "wei')
    assert (
        run_cli("evaluate")
        == run_cli("evaluate", "--run", str(tmp_path / "runs" / "line"))
        == 0
    )
    assert json.loads(metrics_path.read_text())["overall_rmsle"] == pytest.approx(
        initial_rmsle
    )
    leaderboard_df = spark.read.csv(
        str(tmp_path / "runs" / "evaluation_results" / "leaderboard.csv"), header=True
    )
    assert {row.run_name: row.model_type for row in leaderboard_df.collect()} == {
        "line": "one_shot",
        "daily": "autoregressive",
    }
    assert (
        spark.read.json(
            str(tmp_path / "runs" / "line" / "analysis" / "error_growth")
        ).count()
        == 16
    )
