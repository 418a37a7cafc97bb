"""Upserts on plain Parquet."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import date_format, lit, max_by, pmod, shiftright, struct
from pyspark.sql.types import StructType

from shelfcast.operators.screening import prefilter_by_keys, prefiltered_anti_join
from shelfcast.operators.skew import skew_aware_join
from shelfcast.sources.location import Location
from shelfcast.sources.schemas import create_small_df

_MAX_RANGE_PARTITIONS = 1024

# Maps each partition to the versions that contain its rows: a base snapshot followed by deltas.
_PartitionLayout = dict[str, list[int]]


def partition_by_month(date: str = "date") -> Column:
    return date_format(date, "yyyy-MM")


def partition_by_range(number: str, bits: int) -> Column:
    """Partition into ranges of 2 ** ``bits`` consecutive values, wrapping around after 1024 partitions."""
    return pmod(shiftright(number, bits), _MAX_RANGE_PARTITIONS)


class KeyedTable:
    """A merge-on-read table with one row per key. Each partition is stored as a snapshot plus deltas.

    ``partition`` must be derived from the keys, be non-null and have bounded cardinality. An upsert writes only its
    input rows, to a new version directory. The version becomes visible once ``commit.json`` references it, so an
    interrupted job leaves the table unchanged. A partition with more than ``snapshot_every`` versions is compacted
    into a new snapshot; other partitions are not rewritten. With ``screened``, reads prefilter by key, which costs an
    extra small job but avoids shuffling most rows that are neither changed nor requested. This suits large partitions
    with few changes.

    Files written by this instance are deleted once neither of the last two commits references them, which bounds the
    storage used by a running job. Files from earlier runs are never deleted.
    """

    def __init__(
        self,
        folder: Location,
        keys: Sequence[str],
        schema: StructType | str,
        partition: Column | None = None,
        snapshot_every: int = 16,
        screened: bool = False,
    ):
        self.folder = folder
        self.keys = list(keys)
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.snapshot_every = snapshot_every
        self.screened = screened
        self._part = (
            lit("all") if partition is None else partition.cast("string")
        ).alias("part")
        self._commit = folder / "commit.json"
        self._written: dict[int, set[str]] = {}

    @property
    def version(self) -> int:
        """The latest committed version (zero-based), or -1 if the table has never been written."""
        return self._last_commit().get("version", -1)

    def read(self, matching: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally semi-joined with ``matching`` on all of its columns.

        ``matching`` must include the columns that the partition is derived from. Non-matching partitions are pruned.
        """
        layout = self._last_commit().get("layout", {})
        if matching is not None and layout:
            requested_parts = {
                row.part for row in matching.select(self._part).distinct().collect()
            }
            layout = {part: layout[part] for part in requested_parts & layout.keys()}
        return self._current(layout, matching)

    def upsert(
        self, df: DataFrame, batch_id: int | None = None, clustered: bool = False
    ) -> None:
        """Upsert ``df``, which must have unique keys. Streaming callers pass the micro-batch's ``batch_id``.

        Unless the rows are already ``clustered`` by partition, they are rebalanced to avoid writing many small files.
        """
        version, previous_layout = self.version + 1, self._last_commit().get(
            "layout", {}
        )
        layout = previous_layout | {
            part: [*previous_layout.get(part, []), version]
            for part in self._write(df, version, clustered)
        }
        parts_to_compact = {
            part: versions
            for part, versions in layout.items()
            if len(versions) > self.snapshot_every
        }
        if parts_to_compact:
            version += 1
            layout |= {
                part: [version]
                for part in self._write(self._current(parts_to_compact), version)
            }
        self._commit.write_document(
            {"version": version, "batch_id": batch_id, "layout": layout}
        )
        self._expire(previous_layout, layout)

    def holds_batch(self, batch_id: int) -> bool:
        """Return whether the micro-batch was already committed, as happens when it is replayed after a restart."""
        last_batch_id = self._last_commit().get("batch_id")
        return last_batch_id is not None and batch_id <= last_batch_id

    def _last_commit(self) -> dict:
        return self._commit.read_document() if self._commit.exists() else {}

    def _folder(self, version: int, part: str | None = None) -> Location:
        folder = self.folder / "data" / f"version={version}"
        return folder if part is None else folder / f"part={part}"

    def _write(self, df: DataFrame, version: int, clustered: bool = False) -> set[str]:
        """Write ``df`` as ``version`` and return the partitions written."""
        df = df.select(*self.schema.names, self._part)
        folder = self._folder(version)
        (df if clustered else df.hint("rebalance", "part")).write.parquet(
            folder.path, "overwrite", "part"
        )
        parsed_names = (child.name.partition("=") for child in folder.children())
        self._written[version] = {
            part for column, _, part in parsed_names if column == "part"
        }
        return self._written[version]

    def _expire(self, *layouts: _PartitionLayout) -> None:
        for version, parts in list(self._written.items()):
            referenced_parts = {
                part
                for part in parts
                if any(version in layout.get(part, []) for layout in layouts)
            }
            if referenced_parts:
                self._written[version] = referenced_parts
                for part in parts - referenced_parts:
                    self._folder(version, part).remove()
            else:
                del self._written[version]
                self._folder(version).remove()

    def _current(
        self, layout: _PartitionLayout, matching: DataFrame | None = None
    ) -> DataFrame:
        if not layout:
            return create_small_df(self.folder.spark, [], self.schema)
        snapshot = self._load(
            (self._folder(versions[0], part) for part, versions in layout.items()),
            matching,
        )
        delta_folders = [
            self._folder(version, part)
            for part, versions in layout.items()
            for version in versions[1:]
        ]
        if not delta_folders:
            return snapshot.drop("version")
        latest_row = max_by(struct(*self.schema.names), "version").alias("row")
        changes = (
            self._load(delta_folders, matching)
            .groupBy(*self.keys)
            .agg(latest_row)
            .select("row.*")
        )
        if self.screened:
            return changes.unionByName(
                prefiltered_anti_join(snapshot.drop("version"), changes, self.keys)
            )
        return changes.unionByName(
            snapshot.drop("version").join(changes, self.keys, "left_anti")
        )

    def _load(
        self, folders: Iterable[Location], matching: DataFrame | None
    ) -> DataFrame:
        schema = StructType([*self.schema]).add("version", "long").add("part", "string")
        reader = self.folder.spark.read.schema(schema).option(
            "basePath", (self.folder / "data").path
        )
        df = reader.parquet(*[folder.path for folder in folders]).drop("part")
        if matching is None:
            return df
        if self.screened:
            df = prefilter_by_keys(df, matching, matching.columns)
        return skew_aware_join(df, matching, matching.columns, "left_semi").select(
            df.columns
        )
