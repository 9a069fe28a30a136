"""Tests for table, topic and shared folder I/O."""

from types import SimpleNamespace

import pytest
from pyspark.sql.functions import expr, lit, spark_partition_id
from pyspark.sql.types import LongType

from tests import builders
from tests.builders import timestamp_at, list_data_files, window
from tests.compare import assert_rows_equal, collect_tuples
from tickloom import schemas
from tickloom.session import run_concurrently, session_settings
from tickloom.sources import folders, tables, topics
from tickloom.sources.batches import Batch
from tickloom.sources.connectors import ConnectorTable
from tickloom.sources.tables import UpsertTable
from tickloom.streaming.market import metrics_table


def test_append_is_idempotent_and_empty_batch_writes_no_files(spark, tmp_path):
    table = metrics_table(str(tmp_path / "table"))
    df = builders.windows(spark, [window(30), window(90_000)])
    assert table.read(spark).count() == 0
    table.append(df.filter("false"), Batch("job", 0))
    assert (list_data_files(tmp_path), table.read(spark).count()) == ([], 0)

    for batch in (Batch("job", 1), Batch("job", 1), Batch("other", 1)):
        table.append(df, batch)
    assert_rows_equal(table.read(spark), df.union(df))
    assert_rows_equal(table.read(spark, Batch("job", 1)), df)


def test_append_writes_date_partitioned_parquet_and_replay_completes_partial_batch(
    spark, tmp_path, monkeypatch
):
    table = metrics_table(str(tmp_path))
    df = builders.windows(spark, [window(30), window(60), window(90_000)])
    original_move = folders.move

    def fail_on_second_date(session, source, target):
        if "2025-03-10" in target:
            raise OSError("store went away")
        original_move(session, source, target)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(folders, "move", fail_on_second_date)
        table.append(df.repartition(3), Batch("job", 0))
    table.append(df.repartition(3), Batch("job", 0))
    partitions = [
        path.relative_to(tmp_path).parts[0] for path in list_data_files(tmp_path)
    ]
    assert partitions == ["window_date=2025-03-09", "window_date=2025-03-10"]
    assert_rows_equal(spark.read.parquet(str(tmp_path)).drop("window_date"), df)


def test_writers_and_streams_reject_incompatible_layout(
    spark, numbers, tmp_path_factory
):
    df = builders.windows(spark, [window(30)])
    unpartitioned_path = str(tmp_path_factory.mktemp("flat"))
    tables.replace_table(df, unpartitioned_path)
    with pytest.raises(tables.LayoutError):
        metrics_table(unpartitioned_path).append(df, Batch("job", 0))
    with pytest.raises(tables.LayoutError):
        UpsertTable(unpartitioned_path, schemas.METRIC, lit(0)).merge(df, add_numbers)
    with pytest.raises(tables.LayoutError):
        tables.stream_table(spark, numbers.path, numbers.schema)


def test_connector_append_creates_table_and_skips_empty_batches(spark, tmp_path):
    table = ConnectorTable("orc", {"path": str(tmp_path / "table")})
    table.append(spark.range(0), Batch("job", 0))
    assert not (tmp_path / "table").exists()
    for batch_id in (1, 2):
        table.append(spark.range(2), Batch("job", batch_id))
    assert spark.read.orc(str(tmp_path / "table")).count() == 4


def test_replace_table_drops_old_partitions_in_dynamic_overwrite_mode(spark, tmp_path):
    with session_settings(
        spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}
    ):
        tables.replace_table(
            spark.range(3).withColumn("v", lit(1)), str(tmp_path), ["id"]
        )
        tables.replace_table(
            spark.range(1).withColumn("v", lit(2)), str(tmp_path), ["id"]
        )
    assert collect_tuples(
        tables.read_table(spark, str(tmp_path)).select("id", "v")
    ) == [(0, 2)]


def test_failed_replace_leaves_table_unchanged(spark, tmp_path):
    tables.replace_table(spark.range(2), str(tmp_path))
    files_before = list_data_files(tmp_path)
    with pytest.raises(Exception, match="disk on fire"):
        tables.replace_table(
            spark.range(5).filter("assert_true(id < 4, 'disk on fire') is null"),
            str(tmp_path),
        )
    assert list_data_files(tmp_path) == files_before
    assert_rows_equal(tables.read_table(spark, str(tmp_path)), [(0,), (1,)])


def test_snapshot_writer_removes_only_its_own_generations(spark, tmp_path):
    tables.replace_table(spark.range(1), str(tmp_path))
    writer = tables.SnapshotTable(str(tmp_path))
    for size in range(2, 6):
        writer.replace(spark.range(size))
    assert tables.read_table(spark, str(tmp_path)).count() == 5
    assert [
        spark.read.parquet(folder).count()
        for folder in tables.list_superseded_paths(spark, str(tmp_path))
    ] == [1, 4]


@pytest.fixture
def numbers(spark, tmp_path):
    table = UpsertTable(
        str(tmp_path), schemas.columns(id=LongType()), expr("id div 10")
    )
    table.merge(spark.range(0, 30, 5), add_numbers)
    return table


def add_numbers(stored, changes):
    return stored.union(changes).distinct()


def test_merge_rewrites_only_affected_shards(spark, numbers, tmp_path):
    files_before = set(list_data_files(tmp_path))
    numbers.merge(spark.range(10, 12), add_numbers)
    assert {
        path.relative_to(tmp_path).parts[0]
        for path in files_before ^ set(list_data_files(tmp_path))
    } == {"shard=1"}
    assert_rows_equal(
        numbers.read(spark), [(number,) for number in (0, 5, 10, 11, 15, 20, 25)]
    )


def test_merge_failure_between_shards_preserves_data_and_can_be_retried(
    spark, numbers, monkeypatch
):
    original_move = folders.move
    changes = spark.range(11, 22, 10)

    def fail_on_second_shard(session, source, target):
        if "shard=2" in target:
            raise OSError("store went away")
        original_move(session, source, target)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(folders, "move", fail_on_second_shard)
        numbers.merge(changes, add_numbers)
    assert_rows_equal(
        numbers.read(spark), [(number,) for number in (0, 5, 10, 11, 15, 20, 25)]
    )
    numbers.merge(changes, add_numbers)
    assert_rows_equal(
        numbers.read(spark), [(number,) for number in (0, 5, 10, 11, 15, 20, 21, 25)]
    )


@pytest.fixture
def shuffled_records(spark):
    key_expr = "if(id % 3 = 0, string(id % 2), 'hot')"
    records = spark.range(200).selectExpr(
        "id", f"{key_expr} as record_key", "string(id) as record_value"
    )
    return records.repartition(4)


def is_ordered_per_key(pairs):
    values_by_key = {}
    for key, value in pairs:
        values_by_key.setdefault(key, []).append(int(value))
    return sum(map(len, values_by_key.values())) == 200 and all(
        values == sorted(values) for values in values_by_key.values()
    )


def test_folder_topic_preserves_per_key_order_and_skips_committed_batch(
    spark, shuffled_records, tmp_path
):
    topic = topics.FolderTopic(str(tmp_path))
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        topic.publish(shuffled_records, Batch("job", 0), order="id")
    files = list_data_files(tmp_path)
    topic.publish(shuffled_records, Batch("job", 0), order="id")

    assert len(files) > 1 and list_data_files(tmp_path) == files
    pairs_per_file = [
        collect_tuples(
            spark.read.parquet(str(path)).select("record_key", "record_value")
        )
        for path in files
    ]
    assert is_ordered_per_key(pair for pairs in pairs_per_file for pair in pairs)
    assert (
        topic.read(spark).select("record_key", "partition_id").distinct().count() == 3
    )


def test_unordered_records_get_unique_offsets_per_partition(
    spark, shuffled_records, tmp_path
):
    topic = topics.FolderTopic(str(tmp_path))
    for batch in (Batch("job", 0), Batch("job", 1), Batch("other", 0), Batch("job", 1)):
        topic.publish(shuffled_records, batch)
    offsets = topic.read(spark).select("partition_id", "record_offset")
    assert offsets.count() == offsets.distinct().count() == 600


def test_to_kafka_rows_keeps_each_key_ordered_in_one_partition(shuffled_records):
    kafka_df = topics.to_kafka_rows(shuffled_records, "id")
    assert kafka_df.columns == ["key", "value"] and is_ordered_per_key(
        collect_tuples(kafka_df)
    )
    assert kafka_df.select("key", spark_partition_id()).distinct().count() == 3


def test_from_kafka_rows_maps_to_record_schema(spark):
    kafka_schema = """key binary, value binary, topic string, partition int, offset bigint,
                   timestamp timestamp, timestampType int"""
    records = topics.from_kafka_rows(
        spark.createDataFrame(
            [(b"k", b"v", "t", 3, 9, timestamp_at(0), 0)], kafka_schema
        )
    )
    assert (records.schema, collect_tuples(records)) == (
        schemas.RECORD,
        [(9, 3, "t", timestamp_at(0), b"k", b"v")],
    )


def test_kafka_options_and_backlog():
    topic = topics.open_topic("kafka://one:9092,two:9092/trades")
    assert topic.read_options("latest") == {
        "kafka.bootstrap.servers": "one:9092,two:9092",
        "subscribe": "trades",
        "startingOffsets": "latest",
        "failOnDataLoss": "false",
    }
    assert (
        topic.write_options().items()
        >= {"topic": "trades", "kafka.acks": "all"}.items()
    )
    progress = {
        "latestOffset": {"trades": {"0": 10, "1": 4}},
        "endOffset": {"trades": {"0": 7}},
    }
    assert topic.backlog(None, [{"sources": [progress]}]) == 7
    with pytest.raises(ValueError):
        topics.open_topic("kafka://one:9092")


def test_open_topic_parses_query_string_options():
    ssl_topic = topics.open_topic("kafka://one:9092/trades?kafka.security.protocol=SSL")
    assert (ssl_topic.name, ssl_topic.write_options()["kafka.security.protocol"]) == (
        "trades",
        "SSL",
    )
    rate_limited_topic = topics.open_topic("archive?maxFilesPerTrigger=9")
    assert rate_limited_topic == topics.FolderTopic(
        "archive", {"maxFilesPerTrigger": "9"}
    )
    assert topics.open_topic("archive?spread=false") == topics.FolderTopic(
        "archive", spreading=False
    )


def make_fake_session(master, settings):
    checkpoint_dirs = []
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf=settings), checkpoint_dirs


def test_run_folder_uses_configured_checkpoint_dir():
    session, checkpoint_dirs = make_fake_session(
        "yarn", {"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert folders.new_run_folder(session).startswith("hdfs:///shared/")
    assert checkpoint_dirs == ["hdfs:///shared"]


def test_checkpoint_root_falls_back_to_temp_dir_only_in_local_mode(
    tmp_path, monkeypatch
):
    monkeypatch.setattr(folders.tempfile, "tempdir", str(tmp_path))
    assert folders.get_checkpoint_root(make_fake_session("local[2]", {})[0]).startswith(
        str(tmp_path)
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        folders.get_checkpoint_root(make_fake_session("yarn", {})[0])


def test_concurrent_failure_propagates_and_session_settings_are_restored(spark):
    with pytest.raises(ZeroDivisionError), session_settings(
        spark, {"spark.sql.ansi.enabled": "false"}
    ):
        run_concurrently(spark, lambda: 1, lambda: 1 / 0)
    assert spark.conf.get("spark.sql.ansi.enabled", None) is None
