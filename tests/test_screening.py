"""Test that applying a small change set to a large table shuffles only a few of its rows."""

from unittest import mock

import pytest

from shelfcast.operators import screening
from shelfcast.plans.ingest import revisions
from shelfcast.session import session_settings
from tests.support import assert_same_rows, get_executed_plan


@pytest.mark.parametrize(("word_bits", "most"), [(20, 105), (1, 10_001)])
def test_prefilter_has_no_false_negatives_even_when_undersized(spark, word_bits, most):
    df = spark.range(-1, 10_000).selectExpr("nullif(id, -1) AS id")
    keys_df = df.filter("id % 100 = 0 OR id IS NULL").selectExpr(
        "CAST(id AS int) AS id"
    )
    with mock.patch.object(screening, "_WORD_BITS", word_bits):
        candidate_ids = {
            row.id for row in screening.prefilter_by_keys(df, keys_df, ["id"]).collect()
        }
        assert_same_rows(
            screening.prefiltered_anti_join(df, keys_df, ["id"]),
            df.join(keys_df, "id", "left_anti"),
        )
    assert candidate_ids >= set(range(0, 10_000, 100)) and len(candidate_ids) <= most


def test_sales_are_prefiltered_before_join_with_revisions(spark, odd_dir):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert "bit_or" in get_executed_plan(
            revisions.sales_revision_merge(spark, odd_dir)
        )


def test_initial_daily_sales_upsert_uses_single_shuffle(spark, odd_dir):
    table_cls = revisions.KeyedTable
    with mock.patch.object(
        table_cls, "upsert", autospec=True, side_effect=table_cls.upsert
    ) as mock_upsert:
        revisions.panel_incremental_refresh(spark, odd_dir)
    (_, daily_sales_df), kwargs = mock_upsert.call_args_list[0]
    assert (
        kwargs == {"clustered": True}
        and get_executed_plan(daily_sales_df).count("Exchange") == 1
    )
