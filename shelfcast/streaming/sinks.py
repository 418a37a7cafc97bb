"""Exactly-once streaming upserts into a keyed table."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame

from shelfcast.session import session_settings
from shelfcast.sources.keyed_table import KeyedTable, partition_by_range
from shelfcast.sources.scratch import Workspace


@dataclass(frozen=True)
class Pace:
    """Micro-batch size and trigger options for a streaming job.

    By default the job processes all available files and stops. Set ``every`` to a trigger interval, such as
    "1 minute", to keep it running.
    """

    files_per_batch: int | None = None
    every: str | None = None


def store_partition() -> Column:
    """Partition by ranges of 256 stores, so that adding stores increases the partition count rather than the size."""
    return partition_by_range("store_nbr", 8)


def upsert_stream(
    table: KeyedTable,
    stream: DataFrame,
    options: Pace,
    transform: Callable[[DataFrame, int], DataFrame] | None = None,
) -> DataFrame:
    """Upsert each micro-batch of ``stream``, or ``transform(batch_df, batch_id)``, and return the table's rows.

    The checkpoint is stored alongside the table and each commit records its batch id. A restarted job therefore
    resumes where it stopped, and replaying a committed batch is a no-op. No watermark is set, so late data is never
    dropped.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.holds_batch(batch_id):
            # Force evaluation, because Spark only commits a batch's state if the batch is computed.
            batch_df.write.format("noop").mode("append").save()
            return
        # Streaming disables AQE. Re-enable it within the batch to size output files and handle skewed keys.
        with session_settings(
            batch_df.sparkSession, {"spark.sql.adaptive.enabled": "true"}
        ):
            if transform is None:
                table.upsert(batch_df, batch_id)
            else:
                with Workspace(table.folder.spark) as workspace:
                    table.upsert(
                        transform(workspace.save(batch_df), batch_id), batch_id
                    )

    trigger = (
        {"processingTime": options.every} if options.every else {"availableNow": True}
    )
    writer = stream.writeStream.outputMode("update").option(
        "checkpointLocation", (table.folder / "checkpoint").path
    )
    writer.foreachBatch(process_batch).trigger(**trigger).start().awaitTermination()
    return table.read()
