"""Test bronze ingestion from directories on disk. The files are synthetic, and some are intentionally corrupt."""

import json
import math
import os
from datetime import date
from pathlib import Path

import pytest

from motorlake.insurance.feeds import CARS, CLAIMS, CUSTOMERS, SALES
from motorlake.jobs.bronze import load_and_type_feed, load_feed, read_typed_bronze
from motorlake.session import settings
from motorlake.sources.landing import LandingZone, restore_files
from motorlake.sources.profile import read_landed_files
from motorlake.sources.records import build_drift_view
from tests.support import (
    create_df,
    write_landing_files,
    collect_dicts,
    collect_sorted_tuples,
)


@pytest.fixture
def root(tmp_path):
    return tmp_path / "landing zone"


@pytest.fixture
def load(warehouse, root):
    def write_and_load(feed, files, **options):
        write_landing_files(root, files)
        return load_feed(warehouse, LandingZone(str(root), **options), feed).read()

    return write_and_load


def test_each_file_is_loaded_once_using_its_own_header(load):
    first_df = load(
        CARS,
        {
            "a/b/c/x+y cars.csv": 'car_id,name\n1,"Comet, LX"\n',
            "cars/Cars.csv": "car_id\n9\n",
        },
    )
    assert collect_sorted_tuples(first_df, "car_id", "name", "file_path") == [
        (1, "Comet, LX", "a/b/c/x+y cars.csv")
    ]

    load(
        CARS,
        {"cars_2.csv": "\ufeff\r\nColour,NAME,Car_ID\r\nred,Nova,2\r\n\r\nblue\r\n"},
    )
    load(CARS, {"cars_3.csv": "car_id\n3,surplus\ncar_id"})
    assert set(
        collect_sorted_tuples(
            load(CARS, {}), "car_id", "name", "colour", "rescued_data"
        )
    ) == {
        (1, "Comet, LX", None, None),
        (2, "Nova", "red", None),
        (None, None, "blue", None),
        (3, None, None, None),
        (None, None, None, '{"car_id":"car_id"}'),
    }
    assert load(CARS, {}).count() == 5


def test_late_file_with_old_modification_time_is_loaded(load, root):
    load(CARS, {"cars_1.csv": "car_id\n1"})
    write_landing_files(root, {"cars_0.csv": "car_id\n0"})
    os.utime(root / "cars_0.csv", (1e9, 1e9))
    assert collect_sorted_tuples(load(CARS, {}), "car_id") == [(0,), (1,)]


def test_large_file_is_split_into_partitions_that_share_its_header(spark, load):
    content = (
        "\n" * 3000
        + "seats,car_id\n"
        + "".join(f"5,{car_id}\n" for car_id in range(3000))
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "2048"}):
        bronze_df = load(CARS, {"cars.csv": content})
    assert len(bronze_df.inputFiles()) > 5
    assert collect_sorted_tuples(bronze_df, "car_id", "seats") == [
        (car_id, 5) for car_id in range(3000)
    ]


def test_files_are_committed_in_batches(load):
    bronze_df = load(
        CARS,
        {f"cars_{n}.csv": f"car_id,extra_{n}\n{n},x" for n in range(3)},
        bytes_per_batch=40,
    )
    assert collect_sorted_tuples(
        build_drift_view(bronze_df, CARS), "car_id", "new_fields"
    ) == [(n, f"extra_{n}=x") for n in range(3)]
    assert len(set(collect_sorted_tuples(bronze_df, "load_timestamp"))) == 2


def test_type_mismatches_are_rescued_under_source_column_name(load):
    bronze_df = load(
        CUSTOMERS,
        {"customers.csv": 'Default,Balance,cust_id\nno,"1,480.25",7\n1,2.5,8'},
    )
    rescued_json = '{"default":"no","balance":"1,480.25"}'
    assert collect_sorted_tuples(
        bronze_df, "cust_id", "default_flag", "rescued_data"
    ) == [(8, 1, None), (7, None, rescued_json)]


def test_schema_evolution_handles_many_columns_and_unusual_names(load):
    unusual_headers = [
        "_source",
        "price_$",
        "# owners",
        "a`b.c",
        "x" * 300,
        "a\tb",
        "_right_key",
        "version",
        "drift",
        "ß",
        "ss",
    ]
    headers = [*unusual_headers, *(f"#{index}" for index in range(250)), "colour"]
    load(
        CARS,
        {
            "cars_1.csv": ",".join(headers)
            + "\n"
            + ",".join(map(str, range(len(headers))))
        },
    )
    bronze_df = load(CARS, {"cars_2.csv": "Colour\nred"})

    first_row, second_row = sorted(
        collect_dicts(bronze_df), key=lambda row: row["file_path"]
    )
    assert [first_row[name] for name in headers] == [
        str(index) for index in range(len(headers))
    ]
    assert [second_row[name] for name in headers] == [None] * (len(headers) - 1) + [
        "red"
    ]
    assert collect_sorted_tuples(
        build_drift_view(bronze_df, CARS), "file_path", "new_fields"
    )[1] == ("cars_2.csv", "colour=red")


def test_fields_with_reserved_or_empty_names_are_rescued(load):
    bronze_df = load(CARS, {"cars.csv": "a,,file_path,car_id,car_id\n1,2,5,6,7"})
    assert collect_sorted_tuples(bronze_df, "a", "car_id", "rescued_data") == [
        ("1", 6, '{"":"2","file_path":"5"}')
    ]
    assert collect_sorted_tuples(
        build_drift_view(bronze_df, CARS), "new_fields", "file_path"
    ) == [("=2|a=1|file_path=5", "cars.csv")]


def test_files_without_a_header_line_are_reported(spark, load, warehouse):
    files = {
        "cars_0.csv": "",
        "é cars_1.csv": "\r\n\n",
        "cars_2.csv": "7,Comet\n8,Nova",
        "cars_3.csv": "car_id",
    }
    with settings(spark, {"spark.sql.streaming.fileSource.log.compactInterval": "2"}):
        load(CARS, dict(list(files.items())[:1]))
        assert load(CARS, files).count() == 1
    unreadable_files = collect_sorted_tuples(
        warehouse.bronze("unreadable_cars").read(), "file_path", "reason"
    )
    assert unreadable_files == [
        ("cars_0.csv", "empty"),
        ("cars_2.csv", "no known header"),
        ("é cars_1.csv", "empty"),
    ]


def test_interruption_between_listing_and_loading_does_not_report_loaded_files_as_empty(
    load, warehouse
):
    load(CARS, {"cars_0.csv": "car_id\n0"})
    Path(warehouse.bronze("cars").checkpoint, "sources/0/1").write_text("v1")
    load(CARS, {"cars_1.csv": "car_id\n1", "cars_2.csv": ""})
    assert load(CARS, {"cars_3.csv": "car_id\n3"}).count() == 3
    assert collect_sorted_tuples(
        warehouse.bronze("unreadable_cars").read(), "file_path"
    ) == [("cars_2.csv",)]


def test_new_columns_infer_type_from_all_values_and_preserve_raw_text(warehouse, root):
    def load_and_read_typed(file_name, content):
        write_landing_files(root, {file_name: content})
        load_and_type_feed(warehouse, LandingZone(str(root)), CARS)
        return read_typed_bronze(warehouse, CARS).select(
            "car_id", "doors", "sold", "seen"
        )

    first_df = load_and_read_typed("cars_1.csv", "car_id,doors,sold,seen\n1,+04,TRUE,")
    assert [dtype for _, dtype in first_df.dtypes] == [
        "bigint",
        "bigint",
        "boolean",
        "string",
    ]
    assert collect_sorted_tuples(first_df) == [(1, 4, True, None)]
    second_df = load_and_read_typed(
        "cars_2.csv", f"car_id,doors,sold,seen\n2,{'9' * 400},maybe,2024-02-29"
    )
    assert set(collect_sorted_tuples(second_df)) == {
        (1, 4.0, "TRUE", None),
        (2, math.inf, "maybe", date(2024, 2, 29)),
    }
    assert collect_sorted_tuples(warehouse.bronze("cars").read(), "doors")[0] == (
        "+04",
    )


def test_only_sales_feed_drops_blank_rows(load):
    files = {"cars_sales.csv": "car_id,note,$\n,,\nmisfit\n,kept\n,,kept\n"}
    assert load(CARS, files).count() == 4
    assert collect_sorted_tuples(
        build_drift_view(load(SALES, {}), SALES), "new_fields"
    ) == [("$=kept",), ("note=kept",)]


def test_malformed_json_is_reported_and_valid_files_are_loaded(load, warehouse):
    valid_json = json.dumps(
        [{"ClaimID": "1"}, {"claimid": 2, "Towed": True}, {}], indent=2
    )
    load(
        CLAIMS,
        {
            "claims_1.json": valid_json,
            "claims_2.json": valid_json[:-3],
            "claims_3.json": "[]",
            "claims_0.json": "",
        },
    )
    bronze_df = load(
        CLAIMS,
        {
            "claims_4.json": '{"CLAIMID": "", "injury": 4090.50}',
            "claims_5.json": "[{}, null]",
        },
    )

    assert set(collect_sorted_tuples(bronze_df, "claimid", "injury", "towed")) == {
        ("1", None, None),
        ("2", None, "true"),
        (None, None, None),
        ("", "4090.50", None),
    }
    unreadable_files = collect_sorted_tuples(
        warehouse.bronze("unreadable_claims").read(), "file_path", "reason"
    )
    assert unreadable_files == [
        ("claims_0.json", "empty"),
        ("claims_2.json", "malformed"),
        ("claims_5.json", "malformed"),
    ]


def test_restored_files_stay_within_root_and_round_trip(spark, root):
    paths = [
        "../out.csv",
        "/top.csv",
        "_a/.b",
        "a//b",
        "é %41+:*.csv",
        "dir/",
        "車_" * 60 + "/" + "車." * 60,
    ]
    archive_df = create_df(
        spark,
        "file_path string, content string",
        [(path, f"\ufeff{path}\r\n") for path in paths],
    )
    landing = restore_files(archive_df, str(root))
    assert collect_sorted_tuples(
        read_landed_files(spark, landing), "file_path", "content"
    ) == collect_sorted_tuples(archive_df)
    assert [path.name for path in root.parent.iterdir()] == [root.name]
