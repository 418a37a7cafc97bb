"""Test physical plan properties that matter at scale: predicate pushdown, shuffles and skew handling."""

import re

import pytest
from pyspark.sql.functions import col, expr, lit, spark_partition_id, when

from shelfcast.operators.histograms import compute_histogram
from shelfcast.operators.skew import skew_aware_join
from shelfcast.plans.evaluation.scoring import errors_by_series
from shelfcast.plans.features.enrichment import with_transactions
from shelfcast.plans.features.holidays import holiday_proximity
from shelfcast.plans.features.promotions import days_since_promotion
from shelfcast.plans.features.table import FeatureTable, calendar_features
from shelfcast.plans.series.splits import active_series
from shelfcast.session import session_settings
from shelfcast.sources.tables import Tables
from tests.support import get_executed_plan

AGGRESSIVE_SKEW_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


@pytest.mark.parametrize("query", [active_series, errors_by_series])
def test_date_filters_are_pushed_down(spark, sample_dir, query):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        assert re.search(
            r"PushedFilters: \[[^]]*GreaterThanOrEqual\(date",
            get_executed_plan(query(spark, sample_dir)),
        )


def test_date_features_do_not_shuffle_sales(spark, sample_dir):
    assert "Exchange" not in get_executed_plan(calendar_features(spark, sample_dir))
    assert "hashpartitioning" not in get_executed_plan(
        holiday_proximity(spark, sample_dir)
    )


def test_promotion_features_share_one_shuffle_and_avoid_cross_joins(spark, sample_dir):
    tables = Tables(spark, sample_dir)
    plan = get_executed_plan(FeatureTable.derive(tables.sales, tables).rows())
    assert len(re.findall(r"Exchange hashpartitioning\([^)]*family", plan)) == 1
    assert "NestedLoop" not in plan and "Cartesian" not in plan


def test_hot_series_is_spread_across_partitions(spark, odd_dir, large_data_paths):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "16"}):
        rows = (
            days_since_promotion(spark, odd_dir)
            .withColumn("task", spark_partition_id())
            .collect()
        )
    hot_day_rows = [
        row
        for row in rows
        if (row.store_nbr, row.family, str(row.date)) == (1, "TEA,COFFEE", "2017-06-24")
    ]
    assert len({row.task for row in hot_day_rows}) >= 3


def test_aqe_splits_skewed_join_key(spark, sample_dir):
    skewed_key = when(col("id") % 3 == 0, col("id") % 11).otherwise(1)
    df = spark.range(60_000, numPartitions=8).withColumns(
        {"date": lit("2017-01-05").cast("date"), "store_nbr": skewed_key}
    )
    with session_settings(spark, AGGRESSIVE_SKEW_JOIN_CONF):
        joined_df = with_transactions(df, Tables(spark, sample_dir).receipts)
        assert "skew=true" in get_executed_plan(joined_df)
        assert "skew=true" in get_executed_plan(
            skew_aware_join(df, df.groupBy("store_nbr").count(), ["store_nbr"])
        )


def test_aqe_splits_skewed_store_in_stores_join(spark, sample_dir):
    tables = Tables(spark, sample_dir)
    feature_table = FeatureTable.derive(tables.sales, tables)
    skewed_facts_df = feature_table.facts.withColumn(
        "store_nbr", expr("IF(id % 3 = 0, id % 11, 1)")
    ).repartition(8)
    with session_settings(spark, AGGRESSIVE_SKEW_JOIN_CONF):
        assert re.search(
            r"skew=true\) \[store_nbr#\d+L\]",
            get_executed_plan(feature_table._replace(facts=skewed_facts_df).rows()),
        )


def test_aqe_splits_skewed_histogram_group_without_forced_optimization(spark):
    df = spark.range(60_000, numPartitions=8).withColumn(
        "run_id", expr("IF(id % 3 = 0, id % 11, 1)")
    )
    with session_settings(
        spark,
        {
            **AGGRESSIVE_SKEW_JOIN_CONF,
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        },
    ):
        assert "skew=true" in get_executed_plan(
            compute_histogram(df, ["run_id"], "id", lit(5))
        )
