"""The feature table: every row of the merged table with all engineered features."""

from __future__ import annotations

import logging
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count

from shelfcast.columns import (
    CALENDAR_ENTRY_KEYS,
    CYCLICAL_FEATURES,
    TEXT_INTERACTIONS,
    encoded,
)
from shelfcast.functions.dates import calendar_columns
from shelfcast.plans.features.coding import Categories
from shelfcast.plans.features.enrichment import (
    ENRICHED_COLUMNS,
    build_weekly_transactions,
    join_weekly_transactions,
    with_transactions,
)
from shelfcast.plans.features.holidays import (
    count_rows_by_calendar_entry,
    is_holiday,
    with_holiday_distance,
)
from shelfcast.plans.features.interactions import (
    interaction_columns,
    weekend_interaction,
)
from shelfcast.plans.features.oil import with_oil_price
from shelfcast.plans.features.promotions import build_promo_features
from shelfcast.session import run_concurrently, session_settings
from shelfcast.sources.csv_files import write_csv
from shelfcast.sources.location import Location
from shelfcast.sources.schemas import STORE_SCHEMA, get_column_names
from shelfcast.sources.scratch import resolve_output_location, low_footprint_writes
from shelfcast.sources.tables import Tables

log = logging.getLogger(__name__)

FEATURE_COLUMNS = [
    *ENRICHED_COLUMNS,
    *("year", "month", "day", "dayofweek", "promo_roll_sum_7", "promo_roll_sum_30"),
    *("is_weekend", "is_holiday", "promo_weekend_interaction"),
    *TEXT_INTERACTIONS,
    *CYCLICAL_FEATURES,
    *(
        "oil_pct_change",
        "days_since_last_promo",
        "days_to_holiday",
        "days_from_holiday",
    ),
]

# String columns that are label-encoded in the export, and the placeholder category used for nulls.
CODED_COLUMNS = [
    "family",
    "city",
    "state",
    "store_type",
    "holiday_type",
    "locale_name",
    *TEXT_INTERACTIONS,
]
MISSING_CATEGORY = "missing"

# This many rows is about 1 GB of uncompressed CSV.
PLAIN_EXPORT_ROWS = 5_000_000

_SORT_FREE_SETTINGS = {
    # Keeping one writer open per split lets each task skip the sort before a partitioned write.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
    # Use a shuffled hash join for the transactions when their partitions are below this size.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
}
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": 1,
    "parquet.enable.dictionary#id": False,
    "parquet.size.statistics.enabled": False,
}

_STAR_TABLE_SCHEMAS = {
    "facts": """
        split string, id bigint, copy_no int, row_no bigint, date date, store_nbr bigint, family string,
        sales double, onpromotion bigint, transactions bigint, promo_roll_sum_7 double, promo_roll_sum_30 double,
        days_since_last_promo int
    """,
    "days": """
        date date, copy_no int, holiday_type string, locale string, locale_name string, is_holiday int,
        days_to_holiday int, days_from_holiday int, dcoilwtico double, oil_pct_change double,
        year int, month int, day int, dayofweek int, is_weekend int,
        month_sin double, month_cos double, dow_sin double, dow_cos double
    """,
    "stores": STORE_SCHEMA,
    "traffic": "store_nbr bigint, week bigint, transactions array<bigint>",
}


def build_date_features(sales: DataFrame, tables: Tables) -> DataFrame:
    """Build the date dimension for ``sales``: all features that depend only on ``date`` and ``copy_no``."""
    entries = with_holiday_distance(
        count_rows_by_calendar_entry(sales, tables.holidays), tables.holidays
    )
    return with_oil_price(entries, tables.oil).withColumns(
        {**calendar_columns(), "is_holiday": is_holiday()}
    )


class FeatureTable(NamedTuple):
    """The feature table as a star schema, with categorical columns not yet encoded.

    Only a third of the columns are row-level; these form the ``facts`` table. The rest are computed, shuffled and
    stored once per date and ``copy_no`` (``days``) or per store (``stores``), and joined at read time.
    Transactions are stored either in the fact table or, with one row per store and week, in ``traffic``.
    """

    facts: DataFrame
    days: DataFrame
    stores: DataFrame
    traffic: DataFrame | None = None

    @classmethod
    def derive(
        cls, sales: DataFrame, tables: Tables, traffic_apart: bool = False
    ) -> FeatureTable:
        """Build the features for ``sales``, which is ``tables.sales`` or one of its splits.

        ``traffic_apart`` avoids a full shuffle of the sales when the table will be read by series rather than by row.
        """
        # Join first, while the rows are narrow. The window then leaves them sorted by series and date.
        base_df = sales if traffic_apart else with_transactions(sales, tables.receipts)
        facts = build_promo_features(base_df, tables.holidays, sized_by=sales)
        traffic = build_weekly_transactions(tables.receipts) if traffic_apart else None
        return cls(facts, build_date_features(sales, tables), tables.stores, traffic)

    @classmethod
    def load(cls, folder: Location) -> FeatureTable:
        status_file = folder / "status.json"
        if not (
            status_file.exists() and (status := status_file.read_document())["complete"]
        ):
            raise FileNotFoundError(
                f"{folder} holds no finished feature table. Build the features first."
            )

        def read_table(name: str) -> DataFrame:
            return (folder / name).read_table(_STAR_TABLE_SCHEMAS[name])

        if status.get("traffic_apart"):
            return cls(
                read_table("facts").drop("transactions"),
                read_table("days"),
                read_table("stores"),
                read_table("traffic"),
            )
        return cls(read_table("facts"), read_table("days"), read_table("stores"))

    @staticmethod
    def origin(folder: Location) -> dict | None:
        """Return the ``Tables.origin`` saved with the table in ``folder``."""
        return (folder / "status.json").read_document().get("origin")

    def save(self, folder: Location, origin: dict | None = None) -> FeatureTable:
        """Save the table for downstream stages, overwriting any previous one, and return the reloaded table."""

        def write_table(name: str, df: DataFrame) -> None:
            output_df = df.select(
                *[
                    column
                    for column in get_column_names(_STAR_TABLE_SCHEMAS[name])
                    if column in df.columns
                ]
            )
            (folder / name).write_table(
                output_df,
                "split" if "split" in output_df.columns else None,
                **_PARQUET_OPTIONS,
            )

        star_tables = {
            name: df for name, df in self._asdict().items() if df is not None
        }
        (folder / "status.json").write_document({"complete": False})
        with low_footprint_writes(folder.spark), session_settings(
            folder.spark, _SORT_FREE_SETTINGS
        ):
            run_concurrently(
                folder.spark,
                *[partial(write_table, name, df) for name, df in star_tables.items()],
            )
        status = {
            "complete": True,
            "origin": origin,
            "traffic_apart": "traffic" in star_tables,
        }
        (folder / "status.json").write_document(status)
        return FeatureTable.load(folder)

    def whole_facts(self) -> DataFrame:
        """Return the fact table including transactions."""
        return (
            self.facts
            if self.traffic is None
            else join_weekly_transactions(self.facts, self.traffic)
        )

    def dated_facts(self) -> DataFrame:
        """Return the fact table joined to the date dimension."""
        return self.whole_facts().join(self.days, CALENDAR_ENTRY_KEYS, "left")

    def rows(self) -> DataFrame:
        """Return the denormalized table with all ``FEATURE_COLUMNS``."""
        joined = (
            self.whole_facts()
            .join(self.stores, "store_nbr", "left")
            .join(self.days, CALENDAR_ENTRY_KEYS, "left")
        )
        return joined.withColumns(interaction_columns()).select(*FEATURE_COLUMNS)


def _build_encoded_rows(facts: DataFrame, encoded_categories: Categories) -> DataFrame:
    columns = [
        col(encoded(name)).alias(name) if name in CODED_COLUMNS else name
        for name in FEATURE_COLUMNS
    ]
    return (
        encoded_categories.attached_to(facts)
        .withColumns(weekend_interaction())
        .select(*columns)
    )


def feature_table_build(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    plain_rows: int = PLAIN_EXPORT_ROWS,
) -> DataFrame:
    """Build the feature table for both splits and return it with its ten categorical columns label-encoded.

    Writes the ``FeatureTable`` (read by the series cache), its ``dictionary``, the denormalized, encoded exports
    ``train.csv`` and ``test.csv``, and their dimensions in ``shapes.json`` to ``output_dir``. A rerun overwrites them.
    Both exports are gzip-compressed if the table has more than ``plain_rows`` rows.
    """
    tables = Tables(spark, data_dir)
    folder = resolve_output_location(spark, output_dir)
    table = FeatureTable.derive(tables.sales, tables).save(folder, tables.origin)
    compressed = table.facts.count() > plain_rows
    categories = Categories.found_in(table.facts, table.days, table.stores)
    dictionary = categories.fit(CODED_COLUMNS, folder / "dictionary", MISSING_CATEGORY)
    encoded_categories = categories.coded(dictionary)
    # Formatting doubles is the most expensive part of writing CSV, so format the date dimension's once, before the join.
    string_casts = {
        name: col(name).cast("string")
        for name, dtype in encoded_categories.days.dtypes
        if dtype == "double"
    }
    export_df = _build_encoded_rows(
        table.facts,
        encoded_categories._replace(
            days=encoded_categories.days.withColumns(string_casts)
        ),
    )

    def export_split(split: str, *excluded_columns: str) -> dict[str, int]:
        split_df = export_df.filter(col("split") == split).drop(
            "split", "copy_no", *excluded_columns
        )
        observation = Observation()
        write_csv(
            split_df.observe(observation, count("*").alias("rows")),
            folder / f"{split}.csv",
            compressed,
        )
        return {"rows": observation.get["rows"], "columns": len(split_df.columns)}

    train_shape, test_shape = run_concurrently(
        spark, partial(export_split, "train"), partial(export_split, "test", "sales")
    )
    (folder / "shapes.json").write_document({"train": train_shape, "test": test_shape})
    log.info(
        "Feature tables written to %s: train %s, test %s",
        folder,
        train_shape,
        test_shape,
    )
    return _build_encoded_rows(table.facts, encoded_categories)


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every train and test row with its date parts, weekend flag and cyclical month and weekday encodings."""
    return (
        Tables(spark, data_dir)
        .sales.select("split", "id", "date")
        .withColumns(calendar_columns())
    )
