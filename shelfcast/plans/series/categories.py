"""Label dictionaries for the categorical features, and the static features of each series."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bool_or, col, count

from shelfcast.columns import (
    HOLIDAY_ATTRIBUTES,
    SERIES_KEYS,
    STATIC_FEATURES,
    STORE_ATTRIBUTES,
    TEXT_INTERACTIONS,
    encoded,
)
from shelfcast.operators.dictionary import LabelDictionary, get_distinct_labels
from shelfcast.plans.features.coding import Categories
from shelfcast.plans.features.holidays import count_rows_by_calendar_entry
from shelfcast.plans.features.promotions import build_promo_features
from shelfcast.sources.location import Location
from shelfcast.sources.scratch import materialize, resolve_output_location
from shelfcast.sources.tables import Tables

log = logging.getLogger(__name__)

CATEGORICAL_FEATURES = [*STATIC_FEATURES, *HOLIDAY_ATTRIBUTES, *TEXT_INTERACTIONS]
STATIC_CODE_COLUMNS = [encoded(feature) for feature in STATIC_FEATURES]


def static_cat() -> Column:
    """Return the six static codes as one array: city, state, store type, cluster, store and family."""
    return array(*STATIC_CODE_COLUMNS).alias("static_cat")


def build_series_dimension(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Return each train or test series with its store attributes. ``in_train`` flags those with training records."""
    series = sales.groupBy(*SERIES_KEYS).agg(
        bool_or(col("split") == "train").alias("in_train")
    )
    return series.join(stores, "store_nbr", "left")


def encode_static_features(tables: Tables, folder: Location) -> DataFrame:
    """Label-encode the static features of the training series. The dictionary is fitted on both splits and saved."""
    series_dim = materialize(build_series_dimension(tables.sales, tables.stores))
    dictionary = LabelDictionary.fit(
        [series_dim.select(*STATIC_FEATURES)], folder / "dictionary"
    )
    encoded_series = dictionary.encode(series_dim.filter("in_train"))
    return (folder / "static").write_table(
        encoded_series.select(*SERIES_KEYS, *STORE_ATTRIBUTES, *STATIC_CODE_COLUMNS)
    )


def compute_code_ranges(static: DataFrame) -> DataFrame:
    """Return the minimum and maximum code of each encoded column."""
    codes = static.unpivot([], STATIC_CODE_COLUMNS, "column_name", "code")
    return codes.groupBy("column_name").agg(
        F.min("code").alias("min_code"), F.max("code").alias("max_code")
    )


def series_static_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each training series with its static store attributes and the six static codes."""
    static = encode_static_features(
        Tables(spark, data_dir), resolve_output_location(spark, output_dir)
    )
    for column_name, min_code, max_code in compute_code_ranges(static).collect():
        log.info("%s runs from %d to %d", column_name, min_code, max_code)
    return static


def _build_categories(tables: Tables) -> Categories:
    sales, holidays = tables.sales, tables.holidays
    return Categories.found_in(
        build_promo_features(sales, holidays),
        count_rows_by_calendar_entry(sales, holidays),
        tables.stores,
    )


def label_dictionary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save integer codes for the 13 categorical features, then read back and return the saved entries."""
    folder = resolve_output_location(spark, output_dir) / "dictionary"
    return (
        _build_categories(Tables(spark, data_dir))
        .fit(CATEGORICAL_FEATURES, folder)
        .entries()
    )


def vocabulary_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cardinality of each categorical feature, which determines the size of its embedding table."""
    labels = get_distinct_labels(
        _build_categories(Tables(spark, data_dir)).columns_of(CATEGORICAL_FEATURES)
    )
    return labels.groupBy("feature").agg(count("*").alias("n_classes"))
