"""Test that job output is compressed and split to limit disk usage and per-task input size."""

import gzip

import pyarrow.parquet as pq

from shelfcast.plans.features.table import FeatureTable, feature_table_build
from shelfcast.sources.csv_files import write_csv
from shelfcast.sources.location import Location
from shelfcast.sources.tables import Tables


def test_large_feature_table_exports_all_rows_as_gzip(spark, odd_dir, tmp_path):
    rows = (
        feature_table_build(spark, odd_dir, str(tmp_path), plain_rows=10)
        .select("split", "id")
        .collect()
    )
    for split, num_columns in (("train", 36), ("test", 35)):
        lines_per_file = [
            gzip.decompress(path.read_bytes()).splitlines()
            for path in tmp_path.glob(f"{split}.csv/part-*")
        ]
        assert {
            (lines[0][:8], lines[0].count(b",") + 1) for lines in lines_per_file
        } == {(b"id,date,", num_columns)}
        exported_ids = [
            int(line.partition(b",")[0])
            for lines in lines_per_file
            for line in lines[1:]
        ]
        assert sorted(exported_ids) == sorted(
            row.id for row in rows if row.split == split
        )


def test_fact_table_is_saved_with_zstd_compression(spark, odd_dir, tmp_path):
    tables = Tables(spark, odd_dir)
    FeatureTable.derive(tables.sales, tables).save(Location(spark, str(tmp_path)))
    footers = map(pq.read_metadata, tmp_path.glob("facts/*/*.parquet"))
    assert {footer.row_group(0).column(0).compression for footer in footers} == {"ZSTD"}


def test_large_partition_is_split_into_multiple_files(spark, tmp_path):
    write_csv(
        spark.range(1_000_005, numPartitions=1), Location(spark, str(tmp_path / "ids"))
    )
    assert sorted(
        path.read_bytes().count(b"\n") - 1 for path in tmp_path.glob("ids/*.csv")
    ) == [5, 1_000_000]
