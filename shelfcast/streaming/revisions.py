"""Streaming upsert of the latest revision of each sales row, handling duplicate and out-of-order revisions."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.plans.ingest.revisions import partition_by_id, get_latest_revisions
from shelfcast.sources.keyed_table import KeyedTable
from shelfcast.sources.scratch import resolve_output_location
from shelfcast.sources.tables import Tables
from shelfcast.streaming.sinks import Pace, upsert_stream


def stream_revision_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Upsert the latest revision and the distinct revision count for each revised id.

    The state store holds the revision ids seen so far, plus each id's latest revision and count. Duplicates and
    arrival order therefore do not affect the result, and a micro-batch does not need to look up stored rows.
    """
    revisions = (
        Tables(spark, data_dir)
        .stream("sales_revisions", pace.files_per_batch)
        .dropDuplicates(["revision_id"])
    )
    latest_revisions = (
        get_latest_revisions(revisions)
        .withColumnRenamed("n_rows", "n_revisions")
        .drop("revised_at")
    )
    table = KeyedTable(
        resolve_output_location(spark, output_dir) / "revised_rows",
        ["id"],
        latest_revisions.schema,
        partition_by_id(),
    )
    return upsert_stream(table, latest_revisions, pace)
