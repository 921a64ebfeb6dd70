"""End-to-end CLI tests, from synthetic landing files to reports and question answering."""

import json

import pytest

from motorlake.cli import main
from motorlake.insurance.feeds import CLAIMS, FEEDS
from motorlake.plans.inputs import DEFAULT_RUN_DATE, RUN_DATE_SETTING
from motorlake.session import settings
from tests.support import VALID_ROWS, write_landing_files, collect_sorted_tuples


@pytest.fixture
def run(spark, capsys):
    def run_command(*args):
        with settings(spark, {RUN_DATE_SETTING: DEFAULT_RUN_DATE}):
            main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run_command


def build_valid_file(feed):
    row = VALID_ROWS[f"raw_{feed.name}"]
    content = (
        json.dumps(row)
        if feed is CLAIMS
        else f"{','.join(row)}\n{','.join(map(str, row.values()))}\n"
    )
    return {f"branch/{feed.keyword}.{feed.file_format}": content}


def test_list_describes_every_query(run):
    lines = run("list").splitlines()
    assert "refresh_warehouse" in lines[0] and all(
        len(line.split()) > 3 for line in lines
    )


def test_warehouse_commands_end_to_end(spark, run, tmp_path, warehouse):
    landing_dir = tmp_path / "landing"
    write_landing_files(landing_dir, build_valid_file(CLAIMS))
    assert "fact_claims" in run("refresh", landing_dir, warehouse.root)
    assert warehouse.gold("fact_claims").read().isEmpty()

    for feed in FEEDS[:-1]:
        write_landing_files(landing_dir, build_valid_file(feed))
    refresh_output = run("refresh", landing_dir, warehouse.root)
    assert run("refresh", landing_dir, warehouse.root) == refresh_output

    run("run", "claims_star", warehouse.root, "--save", tmp_path / "star")
    denormalized_df = spark.read.parquet(str(tmp_path / "star"))
    assert collect_sorted_tuples(
        denormalized_df, "claimid", "claim_amount", "region", "model"
    ) == [(9, 24500.0, "East", "Comet")]

    assert "21000.0" in run(
        "sql", warehouse.root, "SELECT injury_amount FROM gold_fact_claims"
    )
    assert "gold/business_insights/version=0000000000" in run("unused", warehouse.root)

    assert "Dayton" in run(
        "run", "stream_sales_distinct", warehouse.root, "--output", tmp_path / "kept"
    )
    assert not (tmp_path / "kept" / "inbox").exists()

    run("monitor", warehouse.root)
    assert collect_sorted_tuples(
        warehouse.silver("claim_policy_matches").read(), "claimid", "policy_was_late"
    ) == [("9", True)]

    assert "Comet LX" in run("sql", warehouse.root, "SELECT name FROM typed_cars")

    run("index", warehouse.root)
    assert "Answer based on policies [500]" in run(
        "ask", warehouse.root, "Who holds policy 500?"
    )

    assert "fact_claims" in run(
        "withdraw", warehouse.root, "policies", "branch/policy.csv"
    )
    assert warehouse.gold("fact_claims").read().isEmpty()


def test_profiles_landing_directory_before_loading(run, tmp_path):
    write_landing_files(tmp_path / "landing", {"cars.csv": "car_id,seats\n1,five\n"})
    run("archive", tmp_path / "landing", tmp_path / "data")
    assert "five" in run("run", "rescued_values", tmp_path / "data")
