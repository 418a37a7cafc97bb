"""Apply corrections and late-arriving records to the sales table and its daily aggregates."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    isnull,
    lit,
    struct,
    when,
)

from shelfcast.columns import SERIES_KEYS, SERIES_DAY_KEYS
from shelfcast.functions.numbers import zero_if_null
from shelfcast.operators.screening import prefilter_by_keys
from shelfcast.plans.series.panel import aggregate_daily_sales
from shelfcast.sources.keyed_table import (
    KeyedTable,
    partition_by_range,
    partition_by_month,
)
from shelfcast.sources.location import Location
from shelfcast.sources.schemas import TABLE_SCHEMAS
from shelfcast.sources.scratch import Workspace, resolve_output_location
from shelfcast.sources.tables import Tables

SALES_VALUE_COLUMNS = ["date", *SERIES_KEYS, "sales", "onpromotion"]

_CELL_KEY_SCHEMA = "store_nbr bigint, family string, date date"
_OLD_NEW_COLUMNS = {
    f"{side}_{name}": (side, name)
    for name in ("sales", "onpromotion")
    for side in ("old", "new")
}


def partition_by_id() -> Column:
    """Partition by ranges of about 17 million ids. Ids increase over time, so recent revisions touch few partitions."""
    return partition_by_range("id", 24)


def get_latest_revisions(revisions: DataFrame) -> DataFrame:
    """Return the latest revision and revision count ``n_rows`` per ``id``. Ties go to the highest ``revision_id``."""
    latest = F.max(struct("revised_at", "revision_id", *SALES_VALUE_COLUMNS)).alias(
        "winner"
    )
    return (
        revisions.groupBy("id")
        .agg(latest, count("*").alias("n_rows"))
        .select("id", "winner.*", "n_rows")
    )


def open_sales_table(folder: Location) -> KeyedTable:
    """Open the sales table, keyed by ``id``. Each row records the last revision applied to it, if any."""
    schema = f"{TABLE_SCHEMAS['sales_train']}, revision_id bigint, change string, revised_at timestamp"
    return KeyedTable(
        folder / "sales", ["id"], schema, partition_by_id(), screened=True
    )


def upsert_revisions(table: KeyedTable, revisions: DataFrame) -> None:
    """Update existing ids and insert new ones, ignoring revisions that are not newer than the stored one."""
    version = struct("revised_at", "revision_id")
    change_type = when(col("change").isin("kept", "updated"), "updated").otherwise(
        "inserted"
    )
    is_newer = isnull("stored_stamp.revision_id") | (version > col("stored_stamp"))
    with Workspace(revisions.sparkSession) as workspace:
        latest = workspace.save(get_latest_revisions(revisions))
        existing = table.read(matching=latest.select("id")).select(
            "id", "change", version.alias("stored_stamp")
        )
        table.upsert(
            latest.join(existing, "id", "left")
            .filter(is_newer)
            .withColumn("change", change_type)
        )


def sales_revision_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge all revisions into the sales table and return it, with each row marked 'kept', 'updated' or 'inserted'.

    The first run does a full load of the original sales. After that, only changed rows are written.
    """
    tables = Tables(spark, data_dir)
    sales_table = open_sales_table(resolve_output_location(spark, output_dir))
    if sales_table.version < 0:
        null_revision = {
            "revision_id": lit(None).cast("long"),
            "revised_at": lit(None).cast("timestamp"),
        }
        sales_table.upsert(
            tables.train.withColumns({**null_revision, "change": lit("kept")}),
            clustered=True,
        )
    upsert_revisions(sales_table, tables.read("sales_revisions"))
    return sales_table.read().drop("revised_at")


def open_daily_sales_table(folder: Location) -> KeyedTable:
    """Open the daily aggregates, keyed by series and date. A key with no source rows left is kept with ``n_rows`` 0."""
    schema = f"{_CELL_KEY_SCHEMA}, n_rows bigint, sales double, onpromotion double"
    return KeyedTable(
        folder / "cells", SERIES_DAY_KEYS, schema, partition_by_month(), screened=True
    )


def read_daily_sales(folder: Location) -> DataFrame:
    """Read the stored daily aggregates, which equal ``aggregate_daily_sales`` applied to the revised sales."""
    return open_daily_sales_table(folder).read().filter(col("n_rows") > 0)


def recompute_daily_sales(
    stale_keys: DataFrame, original_sales: DataFrame, latest_revisions: DataFrame
) -> DataFrame:
    """Return the old and new values, new `n_rows` and a `revised` flag for each series day in ``stale_keys``.

    Only sales on the affected dates are read.
    """
    dates = [row.date for row in stale_keys.select("date").distinct().collect()]
    superseded_ids = latest_revisions.select("id", lit(False).alias("new"))
    candidates = prefilter_by_keys(
        original_sales.filter(col("date").isin(dates)), stale_keys, SERIES_DAY_KEYS
    )
    old_rows = candidates.join(stale_keys, SERIES_DAY_KEYS, "left_semi").join(
        superseded_ids, "id", "left"
    )
    new_rows = latest_revisions.select(original_sales.columns).join(
        stale_keys, SERIES_DAY_KEYS, "left_semi"
    )
    rows = old_rows.fillna({"new": True}).withColumn("old", lit(True))
    rows = rows.unionByName(new_rows.withColumns({"old": lit(False), "new": lit(True)}))
    means = [
        zero_if_null(avg(when(col(side), col(name)))).alias(alias)
        for alias, (side, name) in _OLD_NEW_COLUMNS.items()
    ]
    is_revised = count_if(col("old") != col("new")) > 0
    grouped = rows.unionByName(stale_keys, allowMissingColumns=True).groupBy(
        *SERIES_DAY_KEYS
    )
    return grouped.agg(
        *means, count_if("new").alias("n_rows"), is_revised.alias("revised")
    )


def panel_incremental_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Recompute the daily aggregates affected by revisions and return their original and revised values.

    A revision affects both the original and the revised series day of its row. The first run does a full load of the
    original aggregates. Each run then recomputes only the days of ids whose latest revision has not been applied yet.
    If there are none, no sales are read and no table is modified.
    """
    tables = Tables(spark, data_dir)
    folder = resolve_output_location(spark, output_dir)
    changes_schema = ", ".join(
        [
            _CELL_KEY_SCHEMA,
            *[f"{name} double" for name in _OLD_NEW_COLUMNS],
            "revised boolean",
        ]
    )
    daily_table = open_daily_sales_table(folder)
    changes_table = KeyedTable(
        folder / "touched_cells", SERIES_DAY_KEYS, changes_schema, partition_by_month()
    )
    applied_table = KeyedTable(
        folder / "applied_revisions",
        ["id"],
        "id bigint, revision_id bigint",
        partition_by_id(),
    )
    if daily_table.version < 0:
        # Range partitioning by date lets one shuffle both group rows by series day and cluster the output by month.
        by_date = tables.train.select(*SALES_VALUE_COLUMNS).repartitionByRange(
            "date", *SERIES_KEYS
        )
        daily_table.upsert(aggregate_daily_sales(by_date), clustered=True)

    with Workspace(spark) as workspace:
        revisions = tables.read("sales_revisions")
        latest = workspace.save(get_latest_revisions(revisions))
        unapplied = latest.join(
            applied_table.read(), ["id", "revision_id"], "left_anti"
        ).select("id", "revision_id")
        pending, (min_id, max_id) = workspace.measure(
            unapplied, array(F.min("id"), F.max("id"))
        )
        if min_id is not None:
            # Any revision of these ids may have been applied earlier, so recompute the days of every version.
            versions = tables.train.filter(
                col("id").between(min_id, max_id)
            ).unionByName(revisions, True)
            versions = prefilter_by_keys(versions, pending, ["id"]).join(
                pending, "id", "left_semi"
            )
            stale_keys = workspace.save(versions.select(*SERIES_DAY_KEYS).distinct())
            refreshed = workspace.save(
                recompute_daily_sales(stale_keys, tables.train, latest)
            )
            daily_table.upsert(
                refreshed.withColumnsRenamed(
                    {"new_sales": "sales", "new_onpromotion": "onpromotion"}
                )
            )
            changes_table.upsert(refreshed)
            applied_table.upsert(pending)
    return changes_table.read().filter("revised").drop("revised")
