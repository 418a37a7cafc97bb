from datetime import date
from itertools import product
from types import SimpleNamespace
from unittest import mock

import pytest
from pyspark.sql import functions as F

from shelfcast.session import session_settings
from shelfcast.sources.csv_files import read_csv, write_csv
from shelfcast.sources.keyed_table import KeyedTable, partition_by_range
from shelfcast.sources.location import Location
from shelfcast.sources.schemas import create_small_df
from shelfcast.sources.scratch import Workspace, materialize, get_checkpoint_dir
from shelfcast.sources.tables import MULTI_LINE_TABLES_CONF, Tables
from tests.support import assert_same_rows


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    texts = [
        None,
        *(
            "".join(chars)
            for length in range(4)
            for chars in product('a ,"\\\n\r#茶', repeat=length)
        ),
    ]
    rows = [(text, number, text) for number, text in enumerate(texts)]
    schema = "first string, number int, last string"
    target = Location(spark, str(tmp_path / "texts"))
    write_csv(spark.createDataFrame(rows, schema), target)
    assert_same_rows(read_csv(target, schema), rows)


def test_source_csv_files_are_resolved_by_short_name(spark, tmp_path):
    (tmp_path / "test.csv").write_bytes(
        b'id,date,store_nbr,family,onpromotion\r\n5,2017-08-16,1,"A,B",2\r\n'
    )
    (tmp_path / "oil.csv").write_bytes(
        b"date,dcoilwtico\r\n2017-01-02,\r\n2017-01-03,52.5\r\n"
    )
    (tmp_path / "stores.csv").write_bytes(
        b"store_nbr,state,city,type,cluster\n1,S,C,A,1\n"
    )
    tables = Tables(spark, str(tmp_path))

    assert_same_rows(tables.test, [(5, date(2017, 8, 16), 1, "A,B", 2)])
    assert_same_rows(tables.oil, [(date(2017, 1, 2), None), (date(2017, 1, 3), 52.5)])
    with pytest.raises(Exception, match="header does not conform"):
        tables.stores.collect()
    with pytest.raises(FileNotFoundError, match="sales_train"):
        tables.read("sales_train")


def test_large_csv_is_split_into_partitions_unless_multiline(spark, tmp_path):
    (tmp_path / "store_transactions.csv").write_text(
        "date,store_nbr,transactions\n" + "2017-01-02,1,5\n" * 1000
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "4k"}):
        assert Tables(spark, str(tmp_path)).receipts.rdd.getNumPartitions() == 4
        with session_settings(spark, {MULTI_LINE_TABLES_CONF: "store_transactions"}):
            assert Tables(spark, str(tmp_path)).receipts.rdd.getNumPartitions() == 1


def test_upserts_keep_latest_value_per_key_across_snapshots(spark, tmp_path):
    schema, expected = "key int, value int", {}
    table = KeyedTable(
        Location(spark, str(tmp_path)),
        ["key"],
        schema,
        partition_by_range("key", 2),
        snapshot_every=3,
    )
    assert table.read().isEmpty() and not table.holds_batch(0)
    for batch_id in range(8):
        updates = {
            key: batch_id or None for key in range(batch_id % 3, batch_id + 2, 2)
        }
        table.upsert(spark.createDataFrame(list(updates.items()), schema), batch_id)
        expected |= updates
        assert_same_rows(table.read(), expected.items())
    assert table.holds_batch(7) and not table.holds_batch(8)
    assert_same_rows(
        table.read(matching=spark.createDataFrame([(2,), (99,)], "key int")),
        [(2, expected[2])],
    )


def test_upserts_use_bounded_storage_and_do_not_rewrite_other_partitions(
    spark, tmp_path
):
    def open_table() -> KeyedTable:
        return KeyedTable(
            Location(spark, str(tmp_path)),
            ["key"],
            schema,
            partition_by_range("key", 2),
            snapshot_every=8,
        )

    schema = "key int, value int"
    open_table().upsert(
        create_small_df(spark, [(key, -1) for key in range(12)], schema)
    )
    table = open_table()
    initial_files = set(tmp_path.rglob("*.parquet"))
    for value in range(50):
        table.upsert(create_small_df(spark, [(5, value)], schema), clustered=True)
        assert len(set(tmp_path.rglob("*.parquet")) - initial_files) <= 9

    assert initial_files <= set(tmp_path.rglob("*.parquet"))
    assert_same_rows(table.read(), [(key, 49 if key == 5 else -1) for key in range(12)])
    (file,) = table.read(
        matching=create_small_df(spark, [(9,)], "key int")
    ).inputFiles()
    assert "/version=0/part=2/" in file


def test_workspace_deletes_temp_files_and_preserves_retained_results(spark):
    with Workspace(spark) as workspace:
        temp_df, total = workspace.measure(spark.range(5), F.sum("id"))
        retained_df = workspace.keep(temp_df)
    assert (total, retained_df.count()) == (10, 5)
    assert not any(Location(spark, file).exists() for file in temp_df.inputFiles())


def test_write_document_fully_overwrites_existing_file(spark, tmp_path):
    document = Location(spark, str(tmp_path)) / "new" / "note.json"
    document.write_document({"text": "long " * 500})
    document.write_document({"text": "é"})
    assert document.read_document() == {"text": "é"}


@pytest.mark.parametrize("scheme", ["hdfs", "s3a"])
def test_write_document_overwrites_when_rename_fails(spark, tmp_path, scheme):
    document = Location(spark, str(tmp_path)) / "note.json"
    document.write_document("old")
    file_system, path = document._hadoop()
    file_system.rename, file_system.getScheme = lambda *_: False, lambda: scheme
    with mock.patch.object(Location, "_hadoop", return_value=(file_system, path)):
        document.write_document("new")
    assert (tmp_path / "note.json").read_text() == '"new"'


def test_materialize_writes_to_checkpoint_dir(spark):
    assert all(
        get_checkpoint_dir(spark).removeprefix("file:") in file
        for file in materialize(spark.range(3)).inputFiles()
    )


def test_cluster_without_checkpoint_dir_raises():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=spark_context))
