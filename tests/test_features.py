import csv
import json
from datetime import date, timedelta
from pathlib import Path

import pytest

from shelfcast.plans.features import (
    duckdb_sql,
    enrichment,
    holidays,
    interactions,
    oil,
    promotions,
    table,
)
from shelfcast.sources.location import Location
from shelfcast.sources.tables import Tables
from tests.support import (
    Stopped,
    assert_matches_sql,
    assert_same_rows,
    stopping_at,
    write_tables,
)

QUERIES = {
    oil.oil_price_imputation: duckdb_sql.OIL_PRICE_IMPUTATION,
    enrichment.sales_enrichment: duckdb_sql.SALES_ENRICHMENT,
    enrichment.join_coverage_audit: duckdb_sql.JOIN_COVERAGE_AUDIT,
    table.calendar_features: duckdb_sql.CALENDAR_FEATURES,
    table.feature_table_build: duckdb_sql.FEATURE_TABLE,
    promotions.promo_rolling_sums: duckdb_sql.PROMO_ROLLING_SUMS,
    promotions.days_since_promotion: duckdb_sql.DAYS_SINCE_PROMOTION,
    promotions.promo_calendar_windows: duckdb_sql.PROMO_CALENDAR_WINDOWS,
    interactions.interaction_features: duckdb_sql.INTERACTION_FEATURES,
    holidays.holiday_proximity: duckdb_sql.HOLIDAY_PROXIMITY,
    holidays.single_holiday_join: duckdb_sql.SINGLE_HOLIDAY_JOIN,
}


def day(number: int) -> date:
    return date(2017, 1, 1) + timedelta(number)


@pytest.mark.parametrize("query", QUERIES)
def test_matches_reference_sql(outcomes, data_dir, query):
    assert_matches_sql(outcomes[query].result(), QUERIES[query], data_dir)


def test_missing_oil_prices_are_imputed_by_row_position_not_date(spark, tmp_path):
    prices = [
        (day(0), None),
        (day(1), 10.0),
        (day(2), None),
        (day(30), None),
        (day(31), 16.0),
        (day(32), None),
    ]
    result = (
        oil.oil_price_imputation(spark, write_tables(tmp_path, oil_prices=prices[::-1]))
        .orderBy("date")
        .collect()
    )
    assert [row.dcoilwtico for row in result] == pytest.approx([10, 10, 11, 12, 16, 16])
    assert [row.oil_pct_change for row in result] == pytest.approx(
        [0, 0, 0.1, 1 / 11, 1 / 3, 0]
    )


def test_all_null_oil_prices_stay_null_and_are_logged(spark, tmp_path, caplog):
    with caplog.at_level("INFO", "shelfcast"):
        result = oil.oil_price_imputation(
            spark, write_tables(tmp_path, oil_prices=[(day(0), None), (day(1), None)])
        )
    assert_same_rows(result, [(day(0), None, True, 0.0), (day(1), None, True, 0.0)])
    assert "2 still are" in caplog.text


@pytest.mark.parametrize(
    ("holiday_days", "expected"),
    [
        ([5, 9], [(2, -2), (0, 0), (3, 1), (0, 4), (None, 3)]),
        ([5], [(2, -2), (0, 0), (None, 1), (None, 4), (None, 7)]),
        ([], [(None, None)] * 5),
    ],
)
def test_holiday_proximity_before_on_between_and_after_holidays(
    spark, tmp_path, holiday_days, expected
):
    input_dir = write_tables(
        tmp_path,
        sales_train=[
            (offset, day(offset), 1, "A", 1.0, 0) for offset in (3, 5, 6, 9, 12)
        ],
        holidays_events=[
            (day(offset), "Holiday", None, None, None, True)
            for offset in holiday_days * 2
        ],
    )
    result = holidays.holiday_proximity(spark, input_dir).orderBy("date").collect()
    assert [(row.days_to_holiday, row.days_from_holiday) for row in result] == expected


def test_rolling_sum_counts_rows_duplicated_by_holiday_join(spark, tmp_path):
    input_dir = write_tables(
        tmp_path,
        sales_train=[(0, day(0), 1, "A", 1.0, 100), (1, day(1), 1, "A", 1.0, 1)],
        holidays_events=[(day(1), "Event", None, None, None, False)] * 7,
    )
    result = (
        promotions.promo_rolling_sums(spark, input_dir)
        .orderBy("id", "copy_no")
        .collect()
    )
    assert [row.promo_roll_sum_7 for row in result] == [
        100,
        101,
        102,
        103,
        104,
        105,
        106,
        7,
    ]


def test_rebuild_overwrites_train_and_test_exports(
    spark, odd_dir, sample_dir, tmp_path
):
    table.feature_table_build(spark, sample_dir, str(tmp_path))
    row_counts = dict(
        table.feature_table_build(spark, odd_dir, str(tmp_path))
        .groupBy("split")
        .count()
        .collect()
    )

    shapes = json.loads((tmp_path / "shapes.json").read_text())
    for split, num_columns in (("train", 36), ("test", 35)):
        part_files = Path(tmp_path, f"{split}.csv").glob("*.csv")
        records = [
            record
            for path in part_files
            for record in csv.DictReader(path.read_text().splitlines())
        ]
        assert shapes[split] == {"rows": row_counts[split], "columns": num_columns}
        assert (len(records), len(records[0]), "sales" in records[0]) == (
            row_counts[split],
            num_columns,
            split == "train",
        )


def test_load_rejects_partially_written_feature_table(spark, odd_dir, tmp_path):
    tables = Tables(spark, odd_dir)
    location = Location(spark, str(tmp_path))
    features = table.FeatureTable.derive(tables.sales, tables)
    assert_same_rows(features.save(location).rows(), features.rows())
    with stopping_at(Location, "write_table"), pytest.raises(Stopped):
        features.save(location)
    with pytest.raises(FileNotFoundError, match="no finished feature table"):
        table.FeatureTable.load(location)
