"""Roll back data loaded into the warehouse from bad source files.

Bronze, the quarantine tables and the issue logs are kept as an audit trail of what was delivered. The files' rows are
deleted from the clean tables, and every gold key they were merged into is recomputed from the remaining rows.
Only the affected batches and key ranges are rewritten, and their other rows are copied without a shuffle.
KPIs and briefs are updated at the next refresh.
"""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from motorlake.insurance import sales
from motorlake.insurance.dimensions import KEYED_TABLES, Dimension
from motorlake.insurance.feeds import CLAIMS, FEEDS, POLICIES, SALES
from motorlake.jobs.silver import CLEAN, POLICY_FILE, get_claim_history_tables
from motorlake.jobs.warehouse import Warehouse
from motorlake.operators.aggregate import find_changed_keys
from motorlake.operators.joins import (
    semi_join_any,
    split_by_bloom_filter,
    splittable_join,
)
from motorlake.operators.quality import union_all
from motorlake.session import run_concurrently, settings, materialize
from motorlake.sources.keys import KeyStats
from motorlake.sources.landing import Feed
from motorlake.sources.tables import Table

# Maps each file path column of a table to the feed that the file belongs to.
Lineage = Mapping[str, Feed]
# Keep input partitions small: tasks sort the rows they copy, which take about 30 times their on-disk size in memory.
SMALL_SCANS = {
    "spark.sql.files.maxPartitionBytes": "8m",
    "spark.sql.files.openCostInBytes": "64k",
}


def withdraw(warehouse: Warehouse, files: DataFrame) -> DataFrame:
    """Withdraw the files given as ``entity`` (feed name) and ``file_path``, and return a report of changed gold keys.

    The files are recorded first, then gold is repaired. Silver is purged last, because it identifies the keys that
    still need repair. The call is therefore idempotent, even after an interruption: it produces the same tables and
    report until more files are withdrawn.
    """
    withdrawn_table = _get_withdrawn_files_table(warehouse)
    files = files.select("entity", "file_path").distinct()
    withdrawn_table.append(
        files.subtract(withdrawn_table.read()) if withdrawn_table.exists() else files
    )
    withdrawal_no = withdrawn_table.read().count()

    repairs = [
        partial(_repair_keyed_table, warehouse, table, withdrawal_no)
        for table in KEYED_TABLES
    ]
    claims_state, policies_state = get_claim_history_tables(
        warehouse, f"{CLEAN}_{CLAIMS.name}"
    )
    purges = [
        *(
            partial(
                _purge,
                warehouse,
                _get_clean_table(warehouse, feed),
                _get_clean_lineage(feed),
            )
            for feed in FEEDS
        ),
        partial(_purge, warehouse, claims_state, {"file_path": CLAIMS}, "policyid"),
        partial(
            _purge, warehouse, policies_state, {POLICY_FILE: POLICIES}, "policy_number"
        ),
    ]
    with settings(warehouse.spark, SMALL_SCANS):
        reports = run_concurrently(
            warehouse.spark,
            [*repairs, partial(_repair_fact_sales, warehouse, withdrawal_no)],
        )
        run_concurrently(warehouse.spark, purges)
    return union_all(reports)


def exclude_withdrawn_raw_rows(
    warehouse: Warehouse, feed: Feed, raw_df: DataFrame
) -> DataFrame:
    """Filter rows from withdrawn files out of a raw batch or streaming DataFrame."""
    return _exclude_withdrawn_rows(warehouse, raw_df, {"file_path": feed})


def read_clean_stream(warehouse: Warehouse, feed: Feed) -> DataFrame:
    """Stream the rows appended to a clean table, excluding those that have since been withdrawn."""
    return _exclude_withdrawn_rows(
        warehouse, _get_clean_table(warehouse, feed).stream(), _get_clean_lineage(feed)
    )


def _repair_keyed_table(
    warehouse: Warehouse, dimension: Dimension, withdrawal_no: int
) -> DataFrame:
    table = warehouse.gold(dimension.name)
    key = dimension.key
    keys, remaining_df = _get_affected_keys_and_rows(warehouse, dimension.feed, key)
    rebuilt_df = materialize(dimension.merge(remaining_df), "rebuilt")

    def write_report(candidates: DataFrame) -> None:
        # Compare full rows only for keys that may still exist after the rebuild.
        update_candidates, _ = split_by_bloom_filter(candidates, rebuilt_df, key)
        updates = find_changed_keys(update_candidates, rebuilt_df, key).filter(
            "change_type = 'update'"
        )
        deletes = find_changed_keys(
            _join_on_keys(candidates.select(key), keys), rebuilt_df.select(key), key
        )
        _write_change_report(
            warehouse, dimension.name, updates.unionByName(deletes), withdrawal_no
        )

    table.rewrite(
        KeyStats(keys, key),
        lambda df: _replace_rows_for_keys(df, keys, lambda _: rebuilt_df, write_report),
    )
    return _get_report_table(warehouse, dimension.name).read()


def _repair_fact_sales(warehouse: Warehouse, withdrawal_no: int) -> DataFrame:
    table = warehouse.gold("fact_sales")
    keys, remaining_df = _get_affected_keys_and_rows(warehouse, SALES, "sales_id")
    rebuilt_df = materialize(
        sales.compute_sale_measures(remaining_df).distinct(), "rebuilt"
    )

    def filter_to_rebuilt(affected_df: DataFrame) -> DataFrame:
        join_conditions = [
            affected_df[name].eqNullSafe(rebuilt_df[name])
            for name in rebuilt_df.columns
        ]
        return affected_df.join(rebuilt_df, join_conditions, "left_semi")

    def write_report(candidates: DataFrame) -> None:
        # A listing can only lose rows, so it has changed if and only if its row count has.
        counts = (
            df.groupBy("sales_id").count()
            for df in (_join_on_keys(candidates, keys), rebuilt_df)
        )
        changes = find_changed_keys(*counts, "sales_id").withColumn(
            "changed_columns", lit(None).cast("string")
        )
        _write_change_report(warehouse, "fact_sales", changes, withdrawal_no)

    table.revise(
        [keys],
        lambda df: _replace_rows_for_keys(df, keys, filter_to_rebuilt, write_report),
        "sales_id",
    )
    return _get_report_table(warehouse, "fact_sales").read()


def _get_affected_keys_and_rows(
    warehouse: Warehouse, feed: Feed, key: str
) -> tuple[DataFrame, DataFrame]:
    """Return the keys of the withdrawn clean rows, and the remaining clean rows for those keys."""
    clean_df = _get_clean_table(warehouse, feed).read()
    lineage = _get_clean_lineage(feed)
    withdrawn_df = semi_join_any(clean_df, _files(warehouse, lineage))
    keys = materialize(withdrawn_df.select(key).distinct(), "withdrawn-keys")
    return keys, _filter_by_keys(
        _exclude_withdrawn_rows(warehouse, clean_df, lineage), keys
    )


def _write_change_report(
    warehouse: Warehouse, dataset: str, changes: DataFrame, withdrawal_no: int
) -> None:
    """Write the pending changes, unless a previous attempt already reported them before modifying the table."""
    _get_report_table(warehouse, dataset).replace(
        changes.select(lit(dataset).alias("dataset"), "*"), withdrawal_no
    )


def _purge(
    warehouse: Warehouse, table: Table, lineage: Lineage, key: str | None = None
) -> None:
    table.revise(
        _files(warehouse, lineage),
        lambda df: _exclude_withdrawn_rows(warehouse, df, lineage),
        key,
    )


def _join_on_keys(df: DataFrame, keys: DataFrame, how: str = "left_semi") -> DataFrame:
    return splittable_join(df, keys, keys.columns[0], how=how)


def _filter_by_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    candidates, _ = split_by_bloom_filter(df, keys, keys.columns[0])
    return _join_on_keys(candidates, keys)


def _replace_rows_for_keys(
    df: DataFrame,
    keys: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    write_report: Callable[[DataFrame], None] | None = None,
) -> DataFrame:
    """Replace the rows matching ``keys`` with the result of ``transform`` on them. Most other rows are not shuffled.

    The input is scanned twice: once to materialize the Bloom filter candidates, which are passed to ``write_report``
    before anything changes, and once to copy the remaining rows.
    """
    [key] = keys.columns
    candidates, unmatched_df = split_by_bloom_filter(df, keys, key)
    candidates = materialize(candidates, "candidates", "zstd")
    if write_report:
        write_report(candidates)
    # Bloom filter false positives are rare and can be identified from the key column alone.
    false_positives, _ = split_by_bloom_filter(
        candidates, _join_on_keys(candidates.select(key), keys, "left_anti"), key
    )
    rewritten_df = _join_on_keys(false_positives, keys, "left_anti").unionByName(
        transform(_join_on_keys(candidates, keys))
    )
    return unmatched_df.unionByName(rewritten_df.repartitionByRange(key))


def _exclude_withdrawn_rows(
    warehouse: Warehouse, df: DataFrame, lineage: Lineage
) -> DataFrame:
    for files in (
        _files(warehouse, lineage)
        if _get_withdrawn_files_table(warehouse).exists()
        else []
    ):
        df = _join_on_keys(df, files, "left_anti")
    return df


def _files(warehouse: Warehouse, lineage: Lineage) -> list[DataFrame]:
    withdrawn_files_df = _get_withdrawn_files_table(warehouse).read()
    return [
        withdrawn_files_df.filter(col("entity") == feed.name).select(
            col("file_path").alias(column)
        )
        for column, feed in lineage.items()
    ]


def _get_withdrawn_files_table(warehouse: Warehouse) -> Table:
    return warehouse.state("withdrawn_files")


def _get_report_table(warehouse: Warehouse, dataset: str) -> Table:
    return warehouse.state(f"withdrawn_from_{dataset}")


def _get_clean_table(warehouse: Warehouse, feed: Feed) -> Table:
    return warehouse.silver(f"{CLEAN}_{feed.name}")


def _get_clean_lineage(feed: Feed) -> Lineage:
    return {"file_path": feed} | ({POLICY_FILE: POLICIES} if feed is CLAIMS else {})
