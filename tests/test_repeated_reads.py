"""Test how often jobs read each row, and that avoiding extra scans preserves rows with nulls or duplicates."""

from datetime import date
from functools import partial

import pytest
from pyspark.sql import DataFrameReader
from pyspark.sql.functions import col

from motorlake.insurance.feeds import CARS, FEEDS
from motorlake.jobs import bronze, refresh, withdrawal
from motorlake.plans.inputs import open_tables
from motorlake.session import BATCH_BYTES_SETTING, settings
from motorlake.sources import ingest, tables
from motorlake.sources.keys import KeyStats
from motorlake.sources.landing import LandingZone
from motorlake.streaming import join
from motorlake.streaming.runner import drain, fan_out_sink, transforming_sink
from tests.support import (
    create_df,
    write_landing_files,
    collect_sorted_tuples,
    write_extract,
)
from tests.test_task_sizes import join_streams


def counted(rows, reads):
    """Return ``rows`` unchanged, incrementing the ``reads`` accumulator each time a row is read."""

    def count_rows(batches):
        for batch in batches:
            reads.add(batch.num_rows)
            yield batch

    return rows.mapInArrow(count_rows, rows.schema)


def make_counting_drain(reads):
    """Return a ``drain`` wrapper that counts the rows the sink reads from its micro-batches."""
    count_reads = partial(counted, reads=reads)
    return lambda stream, checkpoint, sink: drain(
        stream, checkpoint, transforming_sink(count_reads, sink)
    )


@pytest.fixture
def reads_of(spark, monkeypatch):
    """Provide a function that returns an accumulator counting rows subsequently read from a given table."""
    original_parquet = DataFrameReader.parquet
    reads_by_path = {}

    def read_and_count(reader, *paths):
        df = original_parquet(reader, *paths)
        table_path = paths[0].partition(f"/{tables.VERSION}=")[0]
        return (
            counted(df, reads_by_path[table_path])
            if table_path in reads_by_path
            else df
        )

    monkeypatch.setattr(DataFrameReader, "parquet", read_and_count)
    return lambda table: reads_by_path.setdefault(
        table.path, spark.sparkContext.accumulator(0)
    )


def test_withdrawal_stays_within_scan_limit_per_table(
    spark, warehouse, tmp_path, reads_of
):
    bad_file = {"file_path": "bad"}
    unknown_file = {"file_path": None}
    raw_overrides = {
        "raw_policies": [unknown_file, {"policy_number": 501} | bad_file],
        "raw_claims": [
            {"incident_city": None} | unknown_file,
            bad_file,
            bad_file,
            {"claimid": "10", "policyid": "501"},
        ],
        "raw_sales": [{"city": None}, {"city": None} | bad_file, bad_file],
    }
    extract = open_tables(spark, write_extract(tmp_path / "data", **raw_overrides))
    refresh.refresh_silver(
        warehouse,
        {feed.name: extract.stream(feed) for feed in FEEDS},
        date(2025, 1, 1),
        audits=(),
    )
    refresh.refresh_gold(warehouse)
    max_scans = {
        warehouse.gold("fact_claims"): 2,
        warehouse.gold("fact_sales"): 3,
        warehouse.silver("clean_claims"): 4,
        warehouse.state("clean_claims_claims"): 2,
    }
    max_reads = {
        table: scans * table.read().count() for table, scans in max_scans.items()
    }
    reads = {table: reads_of(table) for table in max_scans}

    files_df = create_df(
        spark, "entity string, file_path string", [(feed.name, "bad") for feed in FEEDS]
    )
    assert collect_sorted_tuples(withdrawal.withdraw(warehouse, files_df)) == [
        ("fact_claims", 9, "update", "incident_city"),
        ("dim_policy", 501, "delete", None),
        ("fact_claims", 10, "delete", None),
        ("fact_sales", 1, "update", None),
    ]
    assert [
        table.path
        for table in max_scans
        if not 0 < reads[table].value <= max_reads[table]
    ] == []
    assert collect_sorted_tuples(
        warehouse.gold("fact_sales").read(), "sales_id", "city"
    ) == [(1, None)]
    assert collect_sorted_tuples(
        warehouse.silver("clean_claims").read(), "claimid", "file_path"
    ) == [(9, None)]


@pytest.mark.parametrize("further_writes", [0, 6])
def test_revise_skips_unaffected_writes_and_preserves_null_and_duplicate_key_lookups(
    spark, warehouse, further_writes
):
    table = warehouse.state("history")
    schema = "key bigint, one string, other string"
    retained_rows = [
        (None, None, None),
        (5, "good", None),
        (5, "good", None),
        (7, None, "good"),
    ]
    writes = [
        [*retained_rows[:3], (6, "bad", None)],
        [],
        [retained_rows[3], (5, None, "worse")],
        [(8, "worse", "bad")],
    ]
    for df in (
        create_df(spark, schema, rows) for rows in [*writes, *[[]] * further_writes]
    ):
        table.append(df, by=KeyStats(df, "key"))

    lookup_dfs = [
        create_df(spark, "one string", [("bad",), (None,)]),
        create_df(spark, "other string", [("worse",)]),
    ]
    for _ in range(2):
        table.revise(
            lookup_dfs,
            lambda rows: rows.filter("NOT one <=> 'bad' AND NOT other <=> 'worse'"),
            "key",
        )
    assert [path.rpartition("=")[2] for path in table.unused_paths()] == [
        "0000000000-append",
        "0000000002-append",
    ]
    assert collect_sorted_tuples(table.read()) == collect_sorted_tuples(
        create_df(spark, schema, [*retained_rows, *writes[3]])
    )
    for key in (None, 5, 7):
        expected_df = create_df(
            spark, schema, [row for row in retained_rows if row[0] == key]
        )
        candidates_df = table.read_near("key", KeyStats(expected_df, "key"))
        assert collect_sorted_tuples(
            candidates_df.filter(col("key").eqNullSafe(key))
        ) == collect_sorted_tuples(expected_df)


@pytest.mark.parametrize(("batch_bytes", "history_passes"), [(1 << 20, 1), (1, 2)])
def test_join_scans_large_batch_once_and_rescans_history_only_above_batch_size(
    spark, warehouse, monkeypatch, reads_of, batch_bytes, history_passes
):
    left = warehouse.bronze("left")
    right = warehouse.bronze("right")
    joined_keys = []
    batch_reads = spark.sparkContext.accumulator(0)
    history_reads = reads_of(warehouse.state("right"))
    monkeypatch.setattr(join, "MOST_TASK_ROWS", 1)
    monkeypatch.setattr(join, "drain", make_counting_drain(batch_reads))
    deliveries = [([1, None, 3], [1, 2, 2, None]), ([1, 2, 2, None], [3, None])]
    with settings(spark, {BATCH_BYTES_SETTING: str(batch_bytes)}):
        for left_keys, right_keys in deliveries:
            left.append(
                create_df(spark, "key bigint", [(key,) for key in left_keys]).coalesce(
                    1
                )
            )
            right.append(
                create_df(spark, "id bigint", [(key,) for key in right_keys]).coalesce(
                    1
                )
            )
            join_streams(
                warehouse,
                lambda joined_df, _: joined_keys.append(
                    [key for (key,) in collect_sorted_tuples(joined_df)]
                ),
            )
    assert joined_keys == [[1], [1, 2, 2, 2, 2, 3]]
    assert (batch_reads.value, history_reads.value) == (13, 3 * history_passes)


def test_each_landing_file_line_is_read_once(spark, warehouse, tmp_path, monkeypatch):
    reads = spark.sparkContext.accumulator(0)
    monkeypatch.setattr(ingest, "drain", make_counting_drain(reads))
    # Synthetic edge cases: a blank line before the header, a duplicate row, a missing ID, and a zero-byte file.
    files = {
        "cars_1.csv": "\ncar_id,colour\n1,red\n1,red\n,blue\n",
        "cars_2.csv": "car_id\n2\n",
        "cars_3.csv": "",
    }
    write_landing_files(tmp_path / "landing", files)
    bronze_table = bronze.load_feed(
        warehouse, LandingZone(str(tmp_path / "landing")), CARS
    )
    assert collect_sorted_tuples(bronze_table.read(), "car_id", "colour") == [
        (1, "red"),
        (1, "red"),
        (2, None),
        (None, "blue"),
    ]
    assert collect_sorted_tuples(
        warehouse.bronze("unreadable_cars").read(), "file_path", "reason"
    ) == [("cars_3.csv", "empty")]
    assert reads.value == 7


def test_fan_out_materializes_batch_before_remaining_sinks_start(spark):
    reads = spark.sparkContext.accumulator(0)
    reads_at_sink_start = []

    def sink(batch_df, _):
        reads_at_sink_start.append(reads.value)
        assert len(batch_df.collect()) == 10

    fan_out_sink(sink, sink, sink)(counted(spark.range(10, numPartitions=2), reads), 0)
    assert reads_at_sink_start == [0, 10, 10] and reads.value == 10


def test_row_counts_are_read_from_parquet_footers(spark, warehouse, monkeypatch):
    df = create_df(spark, "key bigint", [(None,), (1,), (1,)])
    for batch_df in (df, df.limit(0), df):
        warehouse.gold("appended").append(batch_df)
        warehouse.gold("merged").upsert(
            batch_df, "key", lambda changes_df: changes_df.distinct()
        )
    warehouse.gold("empty_file").append(df.limit(0))
    warehouse.gold("no_file").append(df.limit(0), by=KeyStats(df.limit(0), "key"))
    expected = {"appended": 6, "merged": 2, "empty_file": 0, "no_file": 0}
    plans = []
    original_collect = type(df).collect
    original_conf = spark.conf.getAll

    def collect_and_capture_plan(result_df):
        plans.append(result_df._jdf.queryExecution().executedPlan().toString())
        return original_collect(result_df)

    def fake_datasets(_):
        return [(name, "gold", warehouse.gold(name).read()) for name in expected]

    monkeypatch.setattr(refresh, "_datasets", fake_datasets)
    monkeypatch.setattr(type(df), "collect", collect_and_capture_plan)
    assert (
        dict(
            collect_sorted_tuples(
                refresh.get_row_counts(warehouse), "dataset", "row_count"
            )
        )
        == expected
    )
    assert (
        plans[0].count("PushedAggregation: [COUNT(*)]") == len(expected)
        and spark.conf.getAll == original_conf
    )
