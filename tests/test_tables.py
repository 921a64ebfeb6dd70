"""Tests for table storage and the shared checkpoint directory."""

from collections import Counter
from functools import partial
from pathlib import Path
from random import Random
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import (
    col,
    input_file_name,
    lit,
    raise_error,
    regexp_extract,
    when,
)

from motorlake.operators.aggregate import keyed_max
from motorlake.session import (
    CHECKPOINT_SETTING,
    settings,
    shared_folder,
    materialize,
    apply_default_settings,
)
from motorlake.sources.keys import KeyStats
from motorlake.streaming.runner import drain
from tests.support import get_input_files, create_df, collect_sorted_tuples


@pytest.fixture
def table(warehouse):
    return warehouse.gold("things")


def test_reading_missing_table_raises(table):
    assert not table.exists()
    with pytest.raises(FileNotFoundError):
        table.read()


def test_append_is_idempotent_per_batch_id(spark, table):
    for batch_id in (0, 0, 1, 0, None, 1):
        table.append(spark.range(1), batch_id)
    assert table.read().count() == 3


def test_rewrite_fails_on_concurrent_write(spark, table):
    def simulate_concurrent_append(_):
        table.append(spark.range(1))
        return spark.range(5)

    with pytest.raises(FileExistsError, match="Another job"):
        table.rewrite(KeyStats(spark.range(5), "id"), simulate_concurrent_append)
    assert collect_sorted_tuples(table.read()) == [(0,)]


def test_schema_evolution_allows_new_columns_but_rejects_type_changes(spark, table):
    table.append(create_df(spark, "a int", [(1,)]))
    table.append(create_df(spark, "b string, a int", [("x", 2)]))
    assert collect_sorted_tuples(table.read()) == [(2, "x"), (1, None)]
    with pytest.raises(TypeError, match="stored as int"):
        table.append(create_df(spark, "a string", [("3",)]))


def test_read_snapshots_are_isolated_from_later_and_failed_writes(spark, table):
    table.replace(spark.range(2))
    snapshot_df = table.read()
    table.replace(spark.range(5, 6))
    failing_df = spark.range(100).withColumn(
        "id", when(col("id") < 99, col("id")).otherwise(raise_error("stop"))
    )
    with pytest.raises(Exception, match="stop"):
        table.replace(failing_df)
    assert collect_sorted_tuples(snapshot_df) == [(0,), (1,)]
    assert collect_sorted_tuples(table.read()) == [(5,)]


def upsert(table, df):
    table.upsert(df, "id", partial(keyed_max, key="id"))


def test_upserts_split_growing_range_partitions_and_keep_one_row_per_key(spark, table):
    expected, rng = {}, Random(0)
    edge_case_keys = [None, -(2**63), 2**63 - 1, 2**63 - 2]
    batches = [
        [],
        range(3000),
        range(3000, 20_000),
        edge_case_keys,
        [rng.getrandbits(63) for _ in range(9000)],
        [5, None],
    ]
    for batch_id, keys in enumerate(batches):
        upsert(
            table,
            create_df(spark, "id bigint, n int", [(key, batch_id) for key in keys]),
        )
        expected |= dict.fromkeys(keys, batch_id)
    assert Counter(collect_sorted_tuples(table.read())) == Counter(expected.items())
    partition_sizes = collect_sorted_tuples(
        table.read()
        .groupBy(regexp_extract(input_file_name(), "key_from=[^/]*", 0))
        .count(),
        "count",
    )
    assert len(partition_sizes) == 6 and max(partition_sizes) < (len(expected) / 3,)


def test_unused_paths_cover_exactly_the_unreferenced_files(spark, table):
    for df in (spark.range(1), spark.range(10_000), spark.range(1), spark.range(0)):
        upsert(table, df.withColumn("n", lit(1)))

    unused_prefixes = tuple(f"{path}/" for path in table.unused_paths())
    active_files = {
        path
        for path in Path(table.path).rglob("*.parquet")
        if not str(path).startswith(unused_prefixes)
    }
    assert len(unused_prefixes) == 2 and active_files == set(
        get_input_files(table.read())
    )


def test_stream_reads_appends_exactly_once_and_ignores_overwrites(
    spark, table, warehouse
):
    sink_table = warehouse.gold("copy")
    for write, id_range in (
        (table.append, (0, 3)),
        (table.replace, (0, 2)),
        (table.append, (7, 8)),
    ):
        write(spark.range(*id_range))
        drain(table.stream(), sink_table.checkpoint, sink_table.append)
    assert collect_sorted_tuples(table.read()) == [
        (0,),
        (1,),
        (7,),
    ] and collect_sorted_tuples(sink_table.read()) == [(0,), (1,), (2,), (7,)]


def test_revise_rewrites_only_appends_with_matching_values(spark, table):
    for start in (0, 3, 6):
        table.append(spark.range(start, start + 3, numPartitions=1))
    original_files = set(get_input_files(table.read()))
    for deleted_id in (4, 5, 5):
        table.revise(
            [spark.range(deleted_id, deleted_id + 1)],
            lambda df: df.filter(col("id") != deleted_id),
            None,
        )
    assert collect_sorted_tuples(table.read()) == [
        (row_id,) for row_id in (0, 1, 2, 3, 6, 7, 8)
    ]
    assert (
        len(original_files - set(get_input_files(table.read()))) == 1
        and len(table.unused_paths()) == 2
    )


def test_materialize_writes_to_configured_checkpoint_directory(spark):
    materialized_df = materialize(spark.range(3), "numbers")
    assert materialized_df.count() == 3
    assert all(
        spark.conf.get(CHECKPOINT_SETTING) in path
        for path in materialized_df.inputFiles()
    )


def test_shared_folder_requires_checkpoint_directory_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        shared_folder(cluster_session)


def test_default_settings_do_not_override_explicit_config(spark):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert (
            apply_default_settings(spark).conf.get(
                "spark.sql.autoBroadcastJoinThreshold"
            )
            == "-1"
        )
