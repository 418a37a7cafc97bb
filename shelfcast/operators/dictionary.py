"""Label encoding of categorical columns."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, create_map, lit

from shelfcast.columns import encoded
from shelfcast.operators.scans import RunningSum, with_window_measures
from shelfcast.session import run_concurrently
from shelfcast.sources.location import Location
from shelfcast.sources.scratch import materialize

NULL_LABEL = "MISSING"

_ENTRY_SCHEMA = "value string, code int"


def to_label(feature: str, null_label: str = NULL_LABEL) -> Column:
    """Cast a feature to its string label, replacing nulls with ``null_label``."""
    return coalesce(col(feature).cast("string"), lit(null_label))


def get_distinct_labels(
    dfs: Sequence[DataFrame], null_label: str = NULL_LABEL
) -> DataFrame:
    """Return the distinct labels of every column in ``dfs`` as (``feature``, ``value``) rows."""

    def unpivot_labels(df: DataFrame) -> DataFrame:
        labels_df = df.select(
            *[to_label(feature, null_label).alias(feature) for feature in df.columns]
        )
        return labels_df.unpivot([], df.columns, "feature", "value")

    return reduce(DataFrame.union, map(unpivot_labels, dfs)).distinct()


class LabelDictionary:
    """Persisted label vocabularies. A label's code is its zero-based index when sorted by code point.

    Each feature is stored in its own partition directory. Spark therefore knows the size of every vocabulary, and
    uses a broadcast join for the small ones and a shuffle join for those that grow with the data.
    """

    def __init__(self, folder: Location):
        """Load the dictionary saved in ``folder``."""
        self.folder = folder
        metadata = (folder / "vocabularies.json").read_document()
        self.null_label: str = metadata["null_label"]
        self.sizes: dict[str, int] = metadata["sizes"]

    @classmethod
    def fit(
        cls, dfs: Sequence[DataFrame], folder: Location, null_label: str = NULL_LABEL
    ) -> LabelDictionary:
        """Build and save a vocabulary for every column in ``dfs``, treating nulls as ``null_label``."""
        labels_df = materialize(get_distinct_labels(dfs, null_label))

        def save_codes() -> None:
            numbered_df = with_window_measures(
                labels_df, ["feature"], ["value"], code=RunningSum(lit(1))
            )
            codes_df = numbered_df.withColumn("code", (col("code") - 1).cast("int"))
            (folder / "codes").write_table(codes_df, partition_by="feature")

        counts, _ = run_concurrently(
            folder.spark, labels_df.groupBy("feature").count().collect, save_codes
        )
        sizes = {feature: 0 for df in dfs for feature in df.columns} | dict(counts)
        (folder / "vocabularies.json").write_document(
            {"null_label": null_label, "sizes": sizes}
        )
        return cls(folder)

    def damaged_features(self) -> list[str]:
        """Return the features whose saved entry count differs from the fitted vocabulary size."""
        saved_counts = (
            dict(self.entries().groupBy("feature").count().collect())
            if (self.folder / "codes").exists()
            else {}
        )
        return [
            feature
            for feature, size in self.sizes.items()
            if saved_counts.get(feature, 0) != size
        ]

    def entries(self) -> DataFrame:
        """Return all entries as ``feature``, ``value``, ``code`` and the feature's vocabulary size ``n_classes``."""
        size_map = create_map(
            *[lit(element) for item in self.sizes.items() for element in item]
        )
        codes_df = (self.folder / "codes").read_table(
            f"{_ENTRY_SCHEMA}, feature string"
        )
        return codes_df.select(
            "feature",
            "value",
            "code",
            size_map[col("feature")].cast("long").alias("n_classes"),
        )

    def encode(self, df: DataFrame) -> DataFrame:
        """Add ``<feature>_encoded`` for each column that has a vocabulary. Unseen values are encoded as null."""
        for feature in [name for name in df.columns if name in self.sizes]:
            if not self.sizes[feature]:
                df = df.withColumn(encoded(feature), lit(None).cast("int"))
                continue
            codes_df = (self.folder / "codes" / f"feature={feature}").read_table(
                _ENTRY_SCHEMA
            )
            join_condition = to_label(feature, self.null_label) == col("_label")
            df = df.join(
                codes_df.toDF("_label", encoded(feature)), join_condition, "left"
            ).drop("_label")
        return df
