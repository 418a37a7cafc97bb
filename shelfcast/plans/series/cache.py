"""The series cache: the feature table as one row of day-aligned arrays per series, saved for training."""

from __future__ import annotations

import logging
from collections.abc import Iterator, Sequence
from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_from_unix_date,
    lit,
    max_by,
    when,
)

from shelfcast.columns import (
    CYCLICAL_FEATURES,
    SERIES_KEYS,
    STATIC_FEATURES,
    TEXT_INTERACTIONS,
    DAYS_PER_WEEK,
    encoded,
)
from shelfcast.functions.numbers import indicator, zero_if_null
from shelfcast.operators.daily_arrays import (
    DayRange,
    collect_calendar_arrays,
    daily_means,
    daily_presence,
    to_packed_arrays,
)
from shelfcast.operators.dictionary import LabelDictionary
from shelfcast.operators.packed_arrays import (
    DailyRows,
    any_marked,
    as_matrix,
    as_packed,
    as_plain,
    gather_rows,
    pack_weeks,
    packed_slice,
    shifted,
    slices,
)
from shelfcast.operators.skew import skew_aware_join, route_numbered_groups
from shelfcast.plans.features.coding import Categories
from shelfcast.plans.features.promotions import NEVER_PROMOTED
from shelfcast.plans.features.table import FeatureTable
from shelfcast.plans.series.categories import (
    CATEGORICAL_FEATURES,
    STATIC_CODE_COLUMNS,
    static_cat,
)
from shelfcast.session import run_concurrently, session_settings
from shelfcast.sources.location import Location
from shelfcast.sources.schemas import STORE_SCHEMA, get_column_names, create_small_df
from shelfcast.sources.scratch import (
    materialize,
    resolve_output_location,
    low_footprint_writes,
)
from shelfcast.sources.tables import Tables

log = logging.getLogger(__name__)

FEATURE_GROUPS = {
    "numeric": [
        *(
            "sales",
            "onpromotion",
            "dcoilwtico",
            "transactions",
            "promo_roll_sum_7",
            "promo_roll_sum_30",
        ),
        *(
            "oil_pct_change",
            "days_since_last_promo",
            "days_to_holiday",
            "days_from_holiday",
        ),
    ],
    "flags": ["is_weekend", "is_holiday", "promo_weekend_interaction"],
    "cyclical": CYCLICAL_FEATURES,
    "encoded": [encoded(name) for name in TEXT_INTERACTIONS],
}
AVERAGED_FEATURES = [
    *FEATURE_GROUPS["numeric"],
    *FEATURE_GROUPS["flags"],
    *FEATURE_GROUPS["cyclical"],
]
CACHED_FEATURES = [*AVERAGED_FEATURES, *FEATURE_GROUPS["encoded"]]
SALES_FEATURES = ["sales", "onpromotion"]

# Series-level features, and date-level features shared by all series with a record on that date.
SERIES_FEATURES = [
    *SALES_FEATURES,
    "transactions",
    "promo_roll_sum_7",
    "promo_roll_sum_30",
    "days_since_last_promo",
]
DATE_FEATURES = [
    *(
        "dcoilwtico",
        "oil_pct_change",
        "days_to_holiday",
        "days_from_holiday",
        "is_weekend",
        "is_holiday",
    ),
    *CYCLICAL_FEATURES,
]

CALENDAR_SCHEMA = "date date, dcoilwtico double, days_to_holiday double"
_STATIC_SCHEMA = (
    "store_nbr bigint, family string, city string, state string, store_type string, cluster int, in_train boolean, "
    + ", ".join(f"{code} int" for code in STATIC_CODE_COLUMNS)
)

_TEST_ROW_OFFSET = 2**62

_SERIES_CODE, *_CROSS_CODES = FEATURE_GROUPS["encoded"]
_ARRAY_ELEMENT_TYPES = dict.fromkeys(AVERAGED_FEATURES, "double") | dict.fromkeys(
    [*FEATURE_GROUPS["encoded"], "booked"], "int"
)
_LABEL_SCHEMA = (
    "store_nbr bigint, family string, in_train boolean, static_cat array<int>"
)

# A series row decodes to about 100 kB per two years of data. Small row groups limit read batches to megabytes.
_SERIES_BATCH_SIZE = 128
_SERIES_PARQUET_OPTIONS = {
    "parquet.block.row.count.limit": _SERIES_BATCH_SIZE,
    "parquet.enable.dictionary": False,
    "parquet.column.statistics.enabled": False,
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": 1,
}

# With a lower limit, Spark checks the batch size after every row. Fact rows and compressed chunks are small anyway.
_ARROW_BATCH_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": str(2**31 - 1)}


class IncompleteCacheError(FileNotFoundError):
    """Raised when a folder has no complete cache, or is missing data listed in its metadata."""


def build_daily_calendar(days: DataFrame) -> DataFrame:
    """Average ``DATE_FEATURES`` per date over its holiday entries, since every sales record joins to all of them."""
    return days.groupBy("date").agg(*[avg(name).alias(name) for name in DATE_FEATURES])


def _packed_zeros(days: DayRange) -> Column:
    return lit(np.zeros(len(days)).tobytes())


def _with_store_transactions(
    series: DataFrame, transactions: DataFrame, days: DayRange
) -> DataFrame:
    """Add the packed ``transactions`` of each series' store over ``days``."""
    weekly = transactions.withColumn(
        "day",
        days.index(date_from_unix_date((col("week") * DAYS_PER_WEEK).cast("int"))),
    )
    # Force a sort-merge join: the arrays are far larger than the file sizes Spark uses to decide on a broadcast.
    store_arrays = pack_weeks(
        weekly, ["store_nbr"], len(days), {"transactions": "double"}
    ).hint("merge")
    zero_filled = coalesce("transactions", _packed_zeros(days))
    return (
        skew_aware_join(series, store_arrays, ["store_nbr"], "left")
        .withColumn("transactions", zero_filled)
        .hint("merge")
    )


def build_feature_arrays(
    table: FeatureTable, categories: Categories, calendar: DataFrame, days: DayRange
) -> DataFrame:
    """Build one row of packed arrays per series: the 21 cached features over ``days`` and the `booked` mask.

    `booked` marks days with a training record. Numeric features are averaged per day. Codes cannot be averaged, so
    they come from the day's last row. Only series-level features are shuffled; date- and store-level features are
    filled in afterwards on the days where the series has a record.
    """
    facts, series_dim = table.facts, categories.series.select(
        *SERIES_KEYS, _SERIES_CODE, "in_train", static_cat()
    )
    if table.traffic is not None:
        series_dim = _with_store_transactions(series_dim, table.traffic, days)
    fact_features = [name for name in SERIES_FEATURES if name in facts.columns]
    store_features = [name for name in SERIES_FEATURES if name in series_dim.columns]
    store_states = materialize(
        categories.series.select("store_nbr", "state").distinct()
    )
    rows = categories.with_crosses(
        facts.join(store_states, "store_nbr", "left")
    ).select(
        *SERIES_KEYS,
        "row_no",
        days.index("date").alias("day"),
        indicator(col("split") == "train").alias("booked"),
        (
            col("row_no") + when(col("split") == "test", _TEST_ROW_OFFSET).otherwise(0)
        ).alias("arrival"),
        *[col(name).cast("double") for name in fact_features],
        *[zero_if_null(name).alias(name) for name in _CROSS_CODES],
    )

    def aggregate_by_day(skewed_rows: DataFrame) -> DataFrame:
        return skewed_rows.groupBy(*SERIES_KEYS, "day").agg(
            *[F.max(name).alias(name) for name in ("row_no", "booked", "arrival")],
            *[avg(name).alias(name) for name in fact_features],
            *[max_by(name, "arrival").alias(name) for name in _CROSS_CODES],
        )

    # Pre-aggregate skewed series to one row per day before grouping rows by series.
    bounded_rows = route_numbered_groups(
        rows, SERIES_KEYS, "row_no", lambda df: df, aggregate_by_day, sized_by=facts
    )
    grouped, layout = gather_rows(bounded_rows.drop("row_no"), SERIES_KEYS)
    date_arrays = collect_calendar_arrays(
        calendar, days, {name: zero_if_null(name) for name in DATE_FEATURES}
    )
    n_days = len(days)
    fill_values = dict.fromkeys(fact_features, 0) | {
        "days_since_last_promo": NEVER_PROMOTED
    }
    passthrough_columns = get_column_names(_LABEL_SCHEMA)

    def align_to_calendar(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, _SERIES_BATCH_SIZE):
            daily = DailyRows(batch["pieces"], layout, n_days)
            has_record, arrays = daily.presence() == 1, {
                name: daily.mean(name, fill) for name, fill in fill_values.items()
            }
            arrays |= {name: daily.last(name) for name in _CROSS_CODES} | {
                "booked": daily.presence("booked")
            }
            arrays |= {
                name: np.where(has_record, values, 0.0)
                for name, values in date_arrays.items()
            }
            arrays |= {
                name: np.where(has_record, as_matrix(batch[name]), 0.0)
                for name in store_features
            }
            arrays["promo_weekend_interaction"] = np.where(
                date_arrays["is_weekend"] == 1, arrays["onpromotion"], 0.0
            )
            arrays[_SERIES_CODE] = (
                has_record * batch[_SERIES_CODE].fill_null(0).to_numpy()[:, None]
            )
            packed = {name: as_packed(arrays[name]) for name in _ARRAY_ELEMENT_TYPES}
            yield pa.record_batch(
                {name: batch[name] for name in passthrough_columns} | packed
            )

    schema = ", ".join(
        [_LABEL_SCHEMA, *[f"{name} binary" for name in _ARRAY_ELEMENT_TYPES]]
    )
    arrays = grouped.join(series_dim, SERIES_KEYS, "left").mapInArrow(
        align_to_calendar, schema
    )
    return arrays.select(
        *passthrough_columns, lit(days.first).alias("first_date"), *_ARRAY_ELEMENT_TYPES
    )


class SeriesCache:
    """A persisted series cache. Its folder contains:

    - ``series``: one Parquet column of packed arrays per feature, so that each can be read independently, plus the
      ``booked`` mask and a copy of the static codes
    - ``static``: the attributes and codes of each series
    - ``calendar``: the date-level features shared by all series
    - ``dictionary``: the codes of the categorical features
    - ``metadata.json``: feature lists, date range, counts and lineage; marked complete after all other writes finish
    """

    def __init__(self, folder: Location):
        """Open the cache saved in ``folder``."""
        if not self.is_saved_in(folder):
            raise IncompleteCacheError(
                f"{folder} holds no finished series cache. Prepare it first."
            )
        self.folder = folder
        self.metadata = (folder / "metadata.json").read_document()
        self.features: list[str] = [
            name for group in self.metadata["features"].values() for name in group
        ]
        self.days = DayRange(
            *(
                date.fromisoformat(self.metadata[key])
                for key in ("first_date", "last_date")
            )
        )

    @staticmethod
    def is_saved_in(folder: Location) -> bool:
        metadata_file = folder / "metadata.json"
        return metadata_file.exists() and metadata_file.read_document()["complete"]

    @classmethod
    def prepare(cls, features_folder: Location, folder: Location) -> SeriesCache:
        """Build the cache from the train and test features in ``features_folder``, overwriting any existing cache."""
        table = FeatureTable.load(features_folder)
        origin = FeatureTable.origin(features_folder)
        (folder / "metadata.json").write_document({"complete": False})

        def encode_categories() -> Categories:
            categories = Categories.found_in(table.facts, table.days, table.stores)
            return categories.coded(
                categories.fit(CATEGORICAL_FEATURES, folder / "dictionary")
            )

        encoded_categories, calendar, days = run_concurrently(
            folder.spark,
            encode_categories,
            lambda: (folder / "calendar").write_table(build_daily_calendar(table.days)),
            lambda: DayRange.covering(table.days),
        )
        counts, _ = run_concurrently(
            folder.spark,
            lambda: _save_static(encoded_categories.series, folder),
            lambda: _save_series(
                build_feature_arrays(table, encoded_categories, calendar, days), folder
            ),
        )
        return cls._finish(
            folder,
            FEATURE_GROUPS,
            CATEGORICAL_FEATURES,
            days,
            counts | {"origin": origin},
        )

    @classmethod
    def prepare_from_bookings(cls, sales: DataFrame, folder: Location) -> SeriesCache:
        """Build a cache from sales records alone, for a retailer with no store, calendar or transaction data."""
        (folder / "metadata.json").write_document({"complete": False})
        days = DayRange.covering(sales)
        aggregations = daily_means(*SALES_FEATURES) | {"booked": daily_presence()}
        constants = {"first_date": lit(days.first), "transactions": _packed_zeros(days)}
        series = _save_series(
            to_packed_arrays(sales, SERIES_KEYS, days, aggregations).withColumns(
                constants
            ),
            folder,
        )
        (folder / "calendar").write_table(
            create_small_df(folder.spark, [], CALENDAR_SCHEMA)
        )
        empty_stores = create_small_df(folder.spark, [], STORE_SCHEMA)
        series_dim = series.select(*SERIES_KEYS, lit(True).alias("in_train")).join(
            empty_stores, "store_nbr", "left"
        )
        dictionary = LabelDictionary.fit(
            [series_dim.select(*STATIC_FEATURES)], folder / "dictionary"
        )
        counts = _save_static(dictionary.encode(series_dim), folder)
        return cls._finish(
            folder,
            {"numeric": [*SALES_FEATURES, "transactions"]},
            STATIC_FEATURES,
            days,
            counts,
        )

    def stems_from(self, tables: Tables) -> bool:
        """Return whether the cache was built from the current version of the source tables."""
        return self.metadata.get("origin") == tables.origin

    def has_booking(self, days: DayRange) -> Column:
        """Return a predicate, for use with ``series``, that is true if a series has a training record in ``days``."""
        overlap = DayRange(
            max(days.first, self.days.first), min(days.last, self.days.last)
        )
        if overlap.first > overlap.last:
            return lit(False)
        return any_marked(
            "booked", (overlap.first - self.days.first).days, len(overlap)
        )

    def series(
        self,
        features: Sequence[str] | None = None,
        days: DayRange | None = None,
        **extra_columns: Column,
    ) -> DataFrame:
        """Read the arrays of ``features`` (default: all), over ``days`` if given, zero-padded outside the cached range.

        ``extra_columns`` are appended to the result and may use ``has_booking``.
        """
        features = features or self.features
        return self._arrays(
            self._stored(features), features, days, False, extra_columns
        )

    def packed_series(
        self, features: Sequence[str], days: DayRange, **extra_columns: Column
    ) -> DataFrame:
        """Like ``series``, but return packed arrays for tasks that process them as matrices."""
        return self._arrays(self._stored(features), features, days, True, extra_columns)

    def booked_series(self, days: DayRange) -> DataFrame:
        """Like ``series``, but return only ``in_train`` series, with all features and `static_cat`."""
        stored = self._stored(self.features)
        if "static_cat" not in stored.columns:
            stored = stored.join(
                self.static().select(*SERIES_KEYS, "in_train", static_cat()),
                SERIES_KEYS,
            )
        return self._arrays(
            stored.filter("in_train"),
            self.features,
            days,
            False,
            {"static_cat": col("static_cat")},
        )

    def _stored(self, features: Sequence[str]) -> DataFrame:
        stored = self.folder.spark.read.parquet((self.folder / "series").path)
        missing = [name for name in features if name not in stored.columns]
        if missing:
            raise IncompleteCacheError(
                f"The series cache in {self.folder} lacks the features {', '.join(missing)}."
            )
        return stored

    def _arrays(
        self,
        df: DataFrame,
        features: Sequence[str],
        days: DayRange | None,
        packed: bool,
        extra_columns: dict,
    ) -> DataFrame:
        requested_days = self.days if days is None else days
        offset = (requested_days.first - self.days.first).days
        length = len(requested_days)
        to_arrow = as_packed if packed else as_plain
        passthrough_columns = [*SERIES_KEYS, *extra_columns]

        def pad_arrays(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches, _SERIES_BATCH_SIZE):
                matrices = {
                    name: as_matrix(batch[name], _ARRAY_ELEMENT_TYPES[name])
                    for name in features
                }
                arrays = {
                    name: to_arrow(shifted(matrices[name], min(offset, 0), length))
                    for name in features
                }
                yield pa.record_batch(
                    {name: batch[name] for name in passthrough_columns} | arrays
                )

        # Slice in the JVM so only the requested days are sent to Python, which pads those outside the cached range.
        sliced = df.select(
            *SERIES_KEYS,
            *[column.alias(name) for name, column in extra_columns.items()],
            *[
                packed_slice(name, _ARRAY_ELEMENT_TYPES[name], offset, length).alias(
                    name
                )
                for name in features
            ],
        )
        types = dict(sliced.dtypes) | {
            name: "binary" if packed else f"array<{_ARRAY_ELEMENT_TYPES[name]}>"
            for name in features
        }
        schema = ", ".join(f"{name} {data_type}" for name, data_type in types.items())
        date_columns = (
            [lit(self.days.first).alias("first_date")] if days is None else []
        )
        return sliced.mapInArrow(pad_arrays, schema).select(
            *SERIES_KEYS, *date_columns, *features, *extra_columns
        )

    def static(self) -> DataFrame:
        """Read the attributes and codes of all series. ``in_train`` is false for those only in the test split."""
        return (self.folder / "static").read_table(_STATIC_SCHEMA)

    def calendar(self) -> DataFrame:
        return (self.folder / "calendar").read_table(CALENDAR_SCHEMA)

    def dictionary(self) -> LabelDictionary:
        """Load the label dictionary and verify that its entries are complete."""
        dictionary = LabelDictionary(self.folder / "dictionary")
        if incomplete := dictionary.damaged_features():
            raise IncompleteCacheError(
                f"The series cache in {self.folder} lacks codes of {', '.join(incomplete)}."
            )
        return dictionary

    def describe(self) -> DataFrame:
        """Return one row per feature with its shape, min, max and mean absolute value, plus the cache-level counts."""
        features = self.features

        def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches, _SERIES_BATCH_SIZE):
                matrices = [
                    as_matrix(batch[name], _ARRAY_ELEMENT_TYPES[name])
                    for name in features
                ]
                shapes = {
                    "series": [len(matrix) for matrix in matrices],
                    "days": [matrix.shape[1] for matrix in matrices],
                }
                stats = {
                    "lowest": [float(matrix.min()) for matrix in matrices],
                    "highest": [float(matrix.max()) for matrix in matrices],
                    "magnitude": [
                        np.abs(matrix).sum(dtype=float) for matrix in matrices
                    ],
                }
                yield pa.record_batch({"feature": features, **shapes, **stats})

        schema = "feature string, series bigint, days bigint, lowest double, highest double, magnitude double"
        count_columns = ["n_stores", "n_families", "n_combinations"]
        return (
            self._stored(features)
            .select(*features)
            .mapInArrow(summarize, schema)
            .groupBy("feature")
            .agg(
                F.sum("series").alias("n_series"),
                F.max("days").cast("int").alias("n_days"),
                F.min("lowest").alias("min_value"),
                F.max("highest").alias("max_value"),
                (F.sum("magnitude") / F.sum(col("series") * col("days"))).alias(
                    "mean_abs"
                ),
            )
            .withColumns(
                {name: lit(self.metadata[name]).cast("long") for name in count_columns}
            )
        )

    @classmethod
    def _finish(
        cls,
        folder: Location,
        features: dict[str, list[str]],
        categorical: list[str],
        days: DayRange,
        counts: dict,
    ) -> SeriesCache:
        feature_lists = {"features": features, "categorical_features": categorical}
        date_range = {"first_date": days.first, "last_date": days.last}
        (folder / "metadata.json").write_document(
            {"complete": True, **feature_lists, **date_range, **counts}
        )
        return cls(folder)


def _save_series(arrays: DataFrame, folder: Location) -> DataFrame:
    with low_footprint_writes(folder.spark), session_settings(
        folder.spark, _ARROW_BATCH_SETTINGS
    ):
        return (folder / "series").write_table(arrays, **_SERIES_PARQUET_OPTIONS)


def _save_static(encoded_series: DataFrame, folder: Location) -> dict[str, int]:
    """Save the static features and count all series, plus the stores, families and series in the training split."""
    static = (folder / "static").write_table(
        encoded_series.select(*get_column_names(_STATIC_SCHEMA))
    )
    in_train = col("in_train")
    counts = static.agg(
        count("*").alias("n_series"),
        count_distinct(when(in_train, col("store_nbr"))).alias("n_stores"),
        count_distinct(when(in_train, col("family"))).alias("n_families"),
        count_if(in_train).alias("n_combinations"),
    )
    return counts.first().asDict()


def build_cache_from_sources(tables: Tables, folder: Location) -> SeriesCache:
    """Save the feature table to ``features`` and build ``cache`` from it."""
    FeatureTable.derive(tables.sales, tables, traffic_apart=True).save(
        folder / "features", tables.origin
    )
    return SeriesCache.prepare(folder / "features", folder / "cache")


def load_or_build_cache(tables: Tables, folder: Location) -> SeriesCache:
    """Load the cache in ``folder`` even if it is stale, or build it if no complete cache exists."""
    if not SeriesCache.is_saved_in(folder / "cache"):
        return build_cache_from_sources(tables, folder)
    cache = SeriesCache(folder / "cache")
    log.info(
        "Reusing the series cache in %s, which ends on %s",
        cache.folder,
        cache.days.last,
    )
    return cache


def refresh_cache_if_stale(tables: Tables, folder: Location) -> SeriesCache:
    """Return the cache in ``folder``, rebuilding it unless it matches the current source tables."""
    cache = load_or_build_cache(tables, folder)
    return (
        cache if cache.stems_from(tables) else build_cache_from_sources(tables, folder)
    )


def series_cache_prepare(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the series cache from the raw sources and return its 21 day-aligned features per series."""
    return build_cache_from_sources(
        Tables(spark, data_dir), resolve_output_location(spark, output_dir)
    ).series()


def series_cache_reload(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Summarize the cache in ``output_dir`` using only its saved files, building it first if it does not exist."""
    cache = load_or_build_cache(
        Tables(spark, data_dir), resolve_output_location(spark, output_dir)
    )
    log.info(
        "Reloaded %d static rows and the vocabularies %s",
        cache.static().count(),
        cache.dictionary().sizes,
    )
    return cache.describe()
