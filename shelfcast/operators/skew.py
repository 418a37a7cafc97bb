"""Data skew handling for hot groups, such as a web store or a run that forecasts every series."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, struct, xxhash64

from shelfcast.session import get_shuffle_partitions

HOT_GROUP_ROWS_CONF = "spark.shelfcast.hotGroupRows"
DEFAULT_HOT_GROUP_ROWS = 250_000

# Expected sample size for a group at the threshold, which gives a size estimate with about 7% error.
_SKEW_PROBE_ROWS = 200

Step = Callable[[DataFrame], DataFrame]


def route_hot_groups(
    rows: DataFrame,
    keys: Sequence[str],
    ordinary: Step,
    hot: Step,
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Apply ``hot`` to the groups that are too large for one task and ``ordinary`` to all others.

    Both transforms must produce the same result. Group sizes only decide which one runs, so an estimate is enough.
    Sizes are estimated from ``sized_by``, a cheaper DataFrame with the same groups, or from ``rows`` by default.

    A group is hot if it has more rows than ``spark.shelfcast.hotGroupRows`` and is among the P largest, where P is
    the number of shuffle partitions. At most P key hashes are therefore collected to the driver, and no ordinary
    group exceeds both the threshold and 1/P of the rows.
    """
    sizing_df = rows if sized_by is None else sized_by
    threshold = _get_hot_group_threshold(rows.sparkSession)
    if not keys:
        return hot(rows) if sizing_df.count() > threshold else ordinary(rows)

    fraction = min(1.0, _SKEW_PROBE_ROWS / threshold)
    counts_df = (
        sizing_df.select(*keys)
        .sample(fraction, seed=0)
        .groupBy(xxhash64(*keys).alias("group"))
        .count()
    )
    return _route_by_group_size(
        rows, keys, counts_df.filter(col("count") > threshold * fraction), ordinary, hot
    )


def route_numbered_groups(
    rows: DataFrame,
    keys: Sequence[str],
    number: str,
    ordinary: Step,
    hot: Step,
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Like ``route_hot_groups``, for materialized rows with a 1-based row number per group in column ``number``.

    Only hot groups have row numbers above the threshold, so Parquet statistics let the scan skip the others.
    """
    excess_df = (rows if sized_by is None else sized_by).filter(
        col(number) > _get_hot_group_threshold(rows.sparkSession)
    )
    oversized_df = excess_df.groupBy(xxhash64(*keys).alias("group")).agg(
        F.max(number).alias("count")
    )
    return _route_by_group_size(rows, keys, oversized_df, ordinary, hot)


def _get_hot_group_threshold(spark: SparkSession) -> int:
    return int(spark.conf.get(HOT_GROUP_ROWS_CONF, str(DEFAULT_HOT_GROUP_ROWS)))


def _route_by_group_size(
    rows: DataFrame,
    keys: Sequence[str],
    oversized_df: DataFrame,
    ordinary: Step,
    hot: Step,
) -> DataFrame:
    hot_groups = oversized_df.orderBy(desc("count")).take(
        get_shuffle_partitions(rows.sparkSession)
    )
    if not hot_groups:
        return ordinary(rows)
    is_hot = xxhash64(*keys).isin([row["group"] for row in hot_groups])
    return ordinary(rows.filter(~is_hot)).unionByName(hot(rows.filter(is_hot)))


def null_safe_broadcast_join(
    rows: DataFrame, small_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Broadcast join ``small_df`` with null-safe key equality, so hot keys in ``rows`` are never shuffled.

    ``small_df`` must not grow with the data. A fixed number of rows per hot group or per partition is fine.
    """
    join_key = struct(*keys)
    return rows.join(
        broadcast(small_df.withColumn("_key", join_key).drop(*keys)),
        join_key == col("_key"),
    ).drop("_key")


def skew_aware_join(
    rows: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``right_df`` of any size on ``keys`` while allowing Spark to split skewed partitions of ``rows``.

    Spark broadcasts ``right_df`` if it is small enough. Otherwise it splits a skewed partition only if the join does
    not share its partitioning with an upstream or downstream aggregation. Adding a hash as an extra join key
    prevents that sharing. A single bit is enough and adds negligible size to a compressed shuffle.
    """
    dtypes = dict(rows.dtypes)
    hash_bit = xxhash64(*[col(key).cast(dtypes[key]) for key in keys]).bitwiseAND(1)
    return (
        rows.withColumn("_hash", hash_bit)
        .join(right_df.withColumn("_hash", hash_bit), ["_hash", *keys], how)
        .drop("_hash")
    )
