import random
from datetime import date, timedelta
from functools import partial

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, floor, lit, log1p, sequence, when

from shelfcast.functions.arrays import all_finite
from shelfcast.operators import scans
from shelfcast.operators.correlation import correlation_matrix
from shelfcast.operators.daily_arrays import (
    DayRange,
    daily_means,
    daily_presence,
    reindex_daily_array,
    to_daily_arrays,
)
from shelfcast.operators.dictionary import LabelDictionary
from shelfcast.operators.distinct_days import count_distinct_days
from shelfcast.operators.quantiles import QUARTILES, compute_quantiles, with_quantiles
from shelfcast.operators.sampling import sample_per_group
from shelfcast.operators.skew import (
    HOT_GROUP_ROWS_CONF,
    route_hot_groups,
    route_numbered_groups,
)
from shelfcast.session import session_settings
from shelfcast.sources.location import Location
from tests.support import assert_same_rows


@pytest.mark.parametrize("partitions", [3, 40])
def test_sliced_window_measures_match_unsliced(spark, large_data_paths, partitions):
    rng = random.Random(partitions)
    data = [
        (rng.choice(["a", "a", "a", "b", None]), i, rng.choice([None, None, 1, 5]))
        for i in range(200)
    ]
    df = spark.createDataFrame(
        [*data, ("alone", 0, None)], "key string, place int, value long"
    )
    value = col("value")
    measures = {
        "running": scans.RunningSum(col("place")),
        "total": scans.GroupSum(value),
        "latest": scans.RunningMax(when(value == 5, col("place"))),
        **{
            f"last_{window_size}": scans.RollingSum(value, window_size)
            for window_size in (1, 3, 30)
        },
    }
    with session_settings(spark, {"spark.sql.shuffle.partitions": str(partitions)}):
        sliced_rows = scans.with_window_measures_sliced(
            df, ["key"], ["place"], **measures
        ).collect()
    assert_same_rows(
        sliced_rows,
        scans.with_window_measures_unsliced(df, ["key"], ["place"], **measures),
    )


@pytest.mark.parametrize(
    "route", [route_hot_groups, partial(route_numbered_groups, number="row_no")]
)
def test_only_largest_groups_above_threshold_are_hot(spark, route):
    def with_hot_flag(group_df: DataFrame, hot: bool) -> DataFrame:
        return group_df.withColumn("hot", lit(hot))

    df = spark.range(10).select(
        "id", explode(sequence(lit(1), col("id") + 1)).alias("row_no")
    )
    for threshold, expected in ((8, {8, 9}), (1, {6, 7, 8, 9}), (10, set())):
        with session_settings(
            spark,
            {HOT_GROUP_ROWS_CONF: str(threshold), "spark.sql.shuffle.partitions": "4"},
        ):
            result = route(
                df,
                ["id"],
                ordinary=partial(with_hot_flag, hot=False),
                hot=partial(with_hot_flag, hot=True),
            ).collect()
        assert len(result) == 55 and {row.id for row in result if row.hot} == expected


def test_weighted_quantiles_match_quantiles_of_repeated_values(spark, large_data_paths):
    rng = random.Random(3)
    data = [
        (rng.randrange(9), round(rng.gauss(0, 2), 1), rng.randint(1, 4))
        for _ in range(300)
    ]
    probabilities = {
        "lowest": 0.0,
        "third": 1 / 3,
        "median": 0.5,
        "tail": 0.99,
        "highest": 1.0,
    }
    expected = []
    for key in range(9):
        group_values = [
            value
            for row_key, value, weight in data
            if row_key == key
            for _ in range(weight)
        ]
        expected.append(
            (
                key,
                len(group_values),
                *np.quantile(group_values, list(probabilities.values())).tolist(),
            )
        )
    df = spark.createDataFrame(
        [*data, (0, None, 9), (10, None, 1)], "key int, x double, copies int"
    )
    assert_same_rows(
        compute_quantiles(df, ["key"], "x", probabilities, "copies"), expected
    )


def test_hot_group_quantiles_are_exact_for_any_distribution(spark, large_data_paths):
    rng = np.random.default_rng(2)
    groups = {
        "within one bucket": 1e6 + rng.random(50),
        "over all magnitudes": rng.choice([-1, 1], 50)
        * 10 ** rng.uniform(-300, 300, 50),
        "mostly zero": np.r_[np.zeros(20), -np.zeros(20), -1e-9, 3.0],
        "two far values": np.repeat([-5.0, 7e9], 4),
        "not hot": np.array([2.0, 1.0]),
        None: rng.normal(size=30),
    }
    df = spark.createDataFrame(
        [(key, x) for key in groups for x in groups[key].tolist()],
        "key string, x double",
    )
    expected = {
        key: (len(xs), *np.quantile(xs, list(QUARTILES.values())).tolist())
        for key, xs in groups.items()
    }
    with session_settings(spark, {"spark.sql.shuffle.partitions": "5"}):
        result = with_quantiles(df, ["key"], "x", QUARTILES).collect()
    assert sorted(row.x for row in result) == sorted(
        np.concatenate(list(groups.values()))
    )
    assert_same_rows(
        {(row.key, *row[2:]) for row in result},
        [(key, *expected[key]) for key in groups],
    )


@pytest.mark.parametrize("size", [1, 20])
def test_sample_per_group_is_unaffected_by_skew_handling(spark, size):
    df = spark.range(600).withColumn("key", when(col("id") < 300, floor(log1p("id"))))
    baseline = sample_per_group(df, ["key"], ["id"], size, seed=3).collect()
    with session_settings(
        spark, {HOT_GROUP_ROWS_CONF: "3", "spark.sql.shuffle.partitions": "5"}
    ):
        assert_same_rows(sample_per_group(df, ["key"], ["id"], size, seed=3), baseline)
    assert len(baseline) == sum(
        min(count, size) for _, count in df.groupBy("key").count().collect()
    )


def test_counts_distinct_days_before_and_after_unix_epoch(spark):
    rng = random.Random(4)
    dates = [date(1970, 1, 1) + timedelta(rng.randrange(-130, 130)) for _ in range(900)]
    df = spark.createDataFrame(
        [*((1, day) for day in dates), (2, date.max)], "key int, date date"
    )
    expected = [
        (1, len(set(dates)), min(dates), max(dates)),
        (2, 1, date.max, date.max),
    ]
    assert_same_rows(count_distinct_days(df, ["key"]), expected)


@pytest.mark.parametrize("length", [1, 7, 23])
def test_daily_arrays_average_duplicates_and_zero_fill_gaps(spark, length):
    start_date = date(2017, 1, 4)
    records = [
        ("a", 0, 1.0),
        ("a", 0, 2.0),
        ("a", 6, None),
        ("a", 22, -4.0),
        ("a", 23, 9.0),
        ("outside", -1, 5.0),
    ]
    rows = [(key, start_date + timedelta(offset), x) for key, offset, x in records]
    rows = spark.createDataFrame(rows, "key string, date date, x double")
    aggregations = {**daily_means("x"), "seen": daily_presence()}
    date_range = DayRange(start_date, start_date + timedelta(length - 1))
    means = [1.5, *[0.0] * 21, -4.0]
    presence = [int(offset in (0, 6, 22)) for offset in range(23)]
    expected = [
        ("a", True, means[:length], presence[:length]),
        ("outside", False, [0.0] * length, [0] * length),
    ]
    assert_same_rows(
        to_daily_arrays(rows, ["key"], date_range, aggregations, high=col("x") > 8),
        expected,
    )


def test_all_finite_rejects_null_empty_and_non_finite_arrays(spark):
    arrays = [
        [0.0, -1e308, 1e308],
        None,
        [],
        *([1.0, invalid] for invalid in (None, np.nan, np.inf, -np.inf)),
    ]
    df = spark.createDataFrame([(array,) for array in arrays], "xs array<double>")
    assert [row[0] for row in df.select(all_finite("xs")).collect()] == [
        True,
        *[False] * 6,
    ]


def test_correlations_use_pairwise_complete_rows_and_are_numerically_stable(spark):
    rng = np.random.default_rng(5)
    pdf = pd.DataFrame(rng.normal(size=(400, 2)).round(3), columns=["a", "b"])
    pdf["far"] = 1e9 + pdf.a + pdf.b
    pdf["gappy"] = pdf.a.where(pdf.b > 0)
    pdf["constant_there"] = pdf.b.where(pdf.b <= 0, 0.1)
    pdf["absent"] = np.nan
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        pairs = correlation_matrix(
            spark.createDataFrame(pdf).repartition(3), pdf.columns
        ).collect()

    expected = pdf.assign(far=pdf.far - 1e9).corr()
    assert len(pairs) == 36
    for a, b, n, r in pairs:
        assert n == (pdf[a].notna() & pdf[b].notna()).sum()
        assert r == (
            None
            if np.isnan(expected[a][b])
            else pytest.approx(expected[a][b], abs=1e-7)
        )


@pytest.mark.parametrize(
    ("first", "last", "expected"),
    [
        (11, 11, [2]),
        (8, 13, [0, 0, 1, 2, 3, 0]),
        (12, 14, [3, 0, 0]),
        (1, 2, [0, 0]),
        (20, 21, [0, 0]),
    ],
)
def test_reindexed_arrays_are_zero_padded_outside_source_range(
    spark, first, last, expected
):
    source_range, target_range = (
        DayRange(date(2017, 1, a), date(2017, 1, b))
        for a, b in ((10, 12), (first, last))
    )
    assert (
        spark.range(1)
        .select(reindex_daily_array(lit([1, 2, 3]), source_range, target_range))
        .first()[0]
        == expected
    )


def test_reloaded_dictionary_encodes_labels_in_code_point_order(spark, tmp_path):
    labels = ["10", "2", "MISSING", None, "Z", "a", "～", "😀"]
    df = spark.createDataFrame(
        [(label,) for label in [*labels, "unseen"]], "label string"
    )
    LabelDictionary.fit(
        [df.where("label IS DISTINCT FROM 'unseen'")], Location(spark, str(tmp_path))
    )
    encoded_df = LabelDictionary(Location(spark, str(tmp_path))).encode(df)
    assert dict(encoded_df.collect()) == {
        **dict(zip(labels, [0, 1, 2, 2, 3, 4, 5, 6])),
        "unseen": None,
    }
