"""Tables and other sinks, on file systems with and without atomic renames."""

from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import col, lit

from reelpulse.sinks.outputs import ConnectorSink, RoutingSink, TextLogSink
from reelpulse.sinks.tables import (
    AppendTable,
    CatalogTable,
    DailyTable,
    KeyedTable,
    describe_table,
)
from reelpulse.storage import Folder, Snapshots, shared_root
from tests.helpers import assert_same_rows, create_dataframe

ROW_SCHEMA = "key string, value int"


@pytest.fixture(params=[True, False], ids=["atomic renames", "object store"])
def path(request, tmp_path, monkeypatch):
    monkeypatch.setattr(Folder, "renames_atomically", request.param)
    return tmp_path / "table"


def test_append_is_idempotent_on_batch_retry(spark, path):
    table = AppendTable(spark, path).create(spark.range(0).schema)
    assert table.read().count() == 0
    for batch_id, start in (("a", 0), ("b", 1), ("b", 1)):
        table.append(spark.range(start, start + 1), batch_id)
    assert_same_rows(AppendTable(spark, path).read(), [(0,), (1,)])
    assert_same_rows(spark.read.parquet(str(path)), [(0, "a"), (1, "b")])


def test_append_rewrites_uncommitted_batch(spark, path):
    table = AppendTable(spark, path).replace(spark.range(1), "a")
    (path / "batch=a/_SUCCESS").unlink()
    assert table.batches() == []
    assert Folder.renames_atomically or table.read().count() == 0
    table.append(spark.range(2), "a")
    assert_same_rows(table.read(), [(0,), (1,)])


def test_replace_archives_superseded_batch_and_preserves_others(spark, path):
    table = (
        AppendTable(spark, path)
        .replace(spark.range(1), "kept")
        .replace(spark.range(1, 2), "redone")
    )
    table.replace(spark.range(2, 3), "redone")
    assert_same_rows(table.read(), [(0,), (2,)])
    (superseded_path,) = path.glob("_superseded/*/batch=redone")
    assert_same_rows(spark.read.parquet(str(superseded_path)), [(1,)])


def test_create_rejects_schema_mismatch(spark, tmp_path):
    AppendTable(spark, tmp_path).create(spark.range(0).schema)
    with pytest.raises(ValueError, match="id:bigint"):
        AppendTable(spark, tmp_path).create(
            create_dataframe(spark, [], ROW_SCHEMA).schema
        )


def test_named_table_can_be_read_with_sql(spark, tmp_path):
    table = AppendTable(spark, tmp_path, name="named_numbers")
    for expected_count, batch_id in enumerate("ab", start=1):
        table.replace(spark.range(1), batch_id)
        assert spark.sql("SELECT * FROM named_numbers").count() == expected_count


@pytest.mark.parametrize("compact_after", [50, 2])
def test_keyed_table_merges_inserts_updates_and_deletes(spark, path, compact_after):
    table = KeyedTable(spark, path, ["key"], compact_after=compact_after)
    table.start_with(
        create_dataframe(spark, [("a", 1), ("b", 1), ("c", 1)], ROW_SCHEMA)
    ).start_with(create_dataframe(spark, [("ignored", 1)], ROW_SCHEMA))
    rows = [("a", 2, False), ("b", 0, True), ("c", 0, True), ("d", 2, False)]
    changes_df = create_dataframe(spark, rows, f"{ROW_SCHEMA}, _deleted boolean")
    table.merge(changes_df).merge(changes_df).merge(
        create_dataframe(spark, [("c", 3)], ROW_SCHEMA)
    )
    assert_same_rows(table.read(), [("a", 2), ("c", 3), ("d", 2)])


def test_compaction_deletes_only_old_versions_from_same_run(spark, tmp_path):
    KeyedTable(spark, tmp_path, ["key"]).start_with(
        create_dataframe(spark, [("a", 0)], ROW_SCHEMA)
    )
    table = KeyedTable(spark, tmp_path, ["key"], compact_after=1)
    for value in (1, 2):
        table.merge(create_dataframe(spark, [("b", value)], ROW_SCHEMA))
    assert_same_rows(table.read(), [("a", 0), ("b", 2)])
    assert (
        len(list(tmp_path.glob("batch=*"))),
        len(list(tmp_path.glob("_superseded/*/batch=*"))),
    ) == (3, 1)


def test_stale_update_does_not_overwrite_newer_row(spark, tmp_path):
    table = KeyedTable(spark, tmp_path, ["key"], newest_by=["value"])
    table.start_with(create_dataframe(spark, [("a", 5), ("b", 5)], ROW_SCHEMA))
    table.merge(
        table.newest(
            create_dataframe(spark, [("a", 4), ("b", 6), ("b", 7)], ROW_SCHEMA)
        )
    )
    assert_same_rows(table.read(), [("a", 5), ("b", 7)])


def test_routing_sink_writes_to_text_log_and_connector_sinks(spark, tmp_path):
    df = create_dataframe(spark, [("é", 1), ("b", 2)], ROW_SCHEMA)
    log_sink = TextLogSink(spark, tmp_path / "log", "key")
    plain_sink = ConnectorSink("orc", {"path": str(tmp_path / "plain")})
    sink_with_batch_id = ConnectorSink("orc", {"path": str(tmp_path / "orc")}, "batch")
    router = RoutingSink(
        (col("value") == 1, log_sink),
        (lit(True), plain_sink),
        (lit(True), sink_with_batch_id),
    )
    router.create(df.schema)
    router.append(df, "first")
    assert (
        "".join(file.read_text("utf-8") for file in tmp_path.glob("log/*/part-*"))
        == "é\n"
    )
    assert_same_rows(
        spark.read.orc(str(tmp_path / "orc")), [("é", 1, "first"), ("b", 2, "first")]
    )
    assert_same_rows(spark.read.orc(str(tmp_path / "plain")), df)


def test_daily_table_writes_one_partition_per_day_and_one_file_per_small_batch(
    spark, path
):
    table = DailyTable(spark, path).replace(spark.range(1), "backfill")
    for batch_id in (1, 2, 2, 3):
        table.append(
            spark.range(10 * batch_id, 10 * batch_id + 10, numPartitions=5),
            str(batch_id),
        )
    assert_same_rows(table.read(), [(0,), *((row_id,) for row_id in range(10, 40))])
    assert len(list(path.glob("batch=????-??-??/part-*"))) == 3
    assert len(list(path.glob("_staging/*"))) == 1


@pytest.mark.parametrize("partition_by", [None, "key"])
def test_append_to_existing_catalog_table_is_idempotent_after_crash(
    spark, tmp_path, monkeypatch, partition_by
):
    table_name = f"history_by_{partition_by}"
    df = create_dataframe(spark, [("a", 1), ("b c", 2)], ROW_SCHEMA)
    df.write.saveAsTable(
        table_name,
        "parquet",
        partitionBy=partition_by,
        path=str(tmp_path / "some where"),
    )
    original_metadata = describe_table(spark, table_name)
    original_move = Folder.move_files_to

    def append_batch():
        table = CatalogTable(spark, table_name)
        table.create(df.schema)
        table.append(df, "batch")

    def move_and_crash(folder, target):
        original_move(folder, target)
        raise OSError("made-up crash")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Folder, "move_files_to", move_and_crash)
        append_batch()
    append_batch()
    with pytest.raises(ValueError, match="value:int"):
        CatalogTable(spark, table_name).create(spark.range(0).schema)
    with pytest.raises(ValueError, match="exists already"):
        AppendTable(spark, tmp_path / "elsewhere", name=table_name).create(df.schema)
    assert_same_rows(spark.table(table_name).select(*df.columns), df.union(df))
    assert all(
        describe_table(spark, table_name)[field] == original_metadata[field]
        for field in ("columns", "location")
    )


def test_shared_root_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    assert (
        shared_root(
            SimpleNamespace(
                conf={"spark.checkpoint.dir": "/shared"}, sparkContext=spark_context
            )
        )
        == "/shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_root(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_only_latest_snapshot_is_retained_in_shared_root(spark):
    snapshots = Snapshots("test")
    first_df = snapshots.save(spark.range(1))
    first_file = first_df.inputFiles()[0]
    second_df = snapshots.save(first_df.select((col("id") + 1).alias("id")))
    assert urlparse(first_file).path.startswith(urlparse(shared_root(spark)).path)
    assert not Folder(spark, first_file).exists()
    assert_same_rows(second_df, [(1,)])
