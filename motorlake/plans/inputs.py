"""Input tables for the named queries."""

from datetime import UTC, date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from motorlake.insurance import claims, customers, policies, sales
from motorlake.insurance.audits import get_rules_by_feed
from motorlake.insurance.dimensions import FACT_CLAIMS, Dimension
from motorlake.insurance.feeds import CLAIMS, CUSTOMERS, FEEDS, POLICIES, SALES
from motorlake.jobs.silver import ISSUES, check_feed
from motorlake.jobs.warehouse import Warehouse
from motorlake.operators.quality import RuleSet, drop_failing_rows
from motorlake.session import run_concurrently, materialize
from motorlake.sources.folders import Folder
from motorlake.sources.landing import Feed
from motorlake.sources.tables import Table, create_file_stream_reader

# As-of date for policy validation and listing age. Read from config so results do not depend on the system clock.
RUN_DATE_SETTING = "spark.motorlake.runDate"
DEFAULT_RUN_DATE = "2025-01-01"

# Default cutoffs for queries that split historical data from newer data.
START_OF_2024 = datetime(2024, 1, 1, tzinfo=UTC)
MIDDLE_OF_2024 = datetime(2024, 7, 1, tzinfo=UTC)

SCHEMAS = {
    **{f"raw_{feed.name}": feed.bronze_schema for feed in FEEDS},
    "landing_files": "file_path string, modified_at timestamp, content string",
    "policy_chunks": "policy_number bigint, chunk_no int, chunk string, embedding array<float>",
    "policy_questions": "question_id bigint, question string, embedding array<float>",
    "model_replies": "reply_id bigint, reply string",
    "documents": "doc_id bigint, text string",
}


class ExtractTables:
    """Reader for an extract with one Parquet file or directory per table. Silver and gold are derived on demand."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.folder = data_dir.rstrip("/")
        self.run_date = date.fromisoformat(
            spark.conf.get(RUN_DATE_SETTING, DEFAULT_RUN_DATE)
        )

    def table(self, name: str) -> DataFrame:
        """Read a table listed in ``SCHEMAS``."""
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def rules(self, feed: Feed) -> RuleSet:
        """Return the feed's data quality rules as of the run date."""
        return get_rules_by_feed(self.run_date)[feed.name]

    def raw(self, feed: Feed) -> DataFrame:
        """Read the feed's bronze rows."""
        return self.table(f"raw_{feed.name}")

    def all_raw(self) -> dict[str, DataFrame]:
        """Read the bronze rows of every feed, keyed by feed name."""
        return {feed.name: self.raw(feed) for feed in FEEDS}

    def stream(self, feed: Feed) -> DataFrame:
        """Read the feed's bronze rows as a stream. The braces make the path a glob, so it can be a single file."""
        return (
            create_file_stream_reader(self.spark)
            .schema(feed.bronze_schema)
            .parquet(f"{self.folder}/{{raw_{feed.name}.parquet}}")
        )

    def deliveries(self, feed: Feed) -> DataFrame:
        """Read the feed's bronze rows for a backfill: as a stream if stored per delivery, otherwise as a batch."""
        return self.raw(feed)

    def issue_streams(
        self, output: Warehouse, bytes_per_batch: int | None = None
    ) -> dict[str, DataFrame]:
        """Stream each feed's persisted issue log, keyed by feed name. Issue IDs are stable across consumers."""
        logs = run_concurrently(
            self.spark, [partial(self.issue_log, feed, output) for feed in FEEDS]
        )
        return {
            feed.name: log.stream(bytes_per_batch) for feed, log in zip(FEEDS, logs)
        }

    def issue_log(self, feed: Feed, output: Warehouse) -> Table:
        """Refresh the feed's issue log in the output warehouse and return it."""
        [log] = check_feed(output, feed, self.rules(feed), self.stream(feed), ISSUES)
        return log

    def silver(self, feed: Feed) -> DataFrame:
        """Return the feed's clean rows."""
        raw_df = self.raw(feed)
        if feed is CLAIMS:
            return claims.clean(raw_df, self.raw(POLICIES))
        if feed is CUSTOMERS:
            return customers.clean(raw_df)
        return drop_failing_rows(raw_df, self.rules(feed).expectations)

    def gold(self, table: Dimension) -> DataFrame:
        """Return a dimension table or the claims fact table."""
        if table is FACT_CLAIMS:
            # Duplicates do not affect max(), so deduplicate resent policies first to limit fan-out in the claims join.
            return table.merge(
                claims.clean(
                    self.raw(CLAIMS),
                    policies.select_bind_dates(self.raw(POLICIES)).distinct(),
                )
            )
        return table.merge(self.silver(table.feed))

    def fact_sales(self) -> DataFrame:
        """Return the sales fact table."""
        return sales.compute_sale_measures(self.silver(SALES)).distinct()

    def reusable(self, df: DataFrame) -> DataFrame:
        """Materialize derived silver or gold rows so that repeated scans are cheap."""
        return materialize(df, "derived")


class WarehouseTables(ExtractTables):
    """Reader for a warehouse whose bronze, silver and gold layers are already persisted."""

    def __init__(self, spark: SparkSession, data_dir: str):
        super().__init__(spark, data_dir)
        self._warehouse = Warehouse(spark, data_dir)

    def raw(self, feed: Feed) -> DataFrame:
        return self._warehouse.bronze(feed.name).read()

    def stream(self, feed: Feed) -> DataFrame:
        return self._warehouse.bronze(feed.name).stream()

    def deliveries(self, feed: Feed) -> DataFrame:
        return self.stream(feed)

    def issue_log(self, feed: Feed, output: Warehouse) -> Table:
        return self._warehouse.silver(f"{ISSUES}_{feed.name}")

    def silver(self, feed: Feed) -> DataFrame:
        return self._warehouse.silver(f"clean_{feed.name}").read()

    def gold(self, table: Dimension) -> DataFrame:
        return self._warehouse.gold(table.name).read()

    def fact_sales(self) -> DataFrame:
        return self._warehouse.gold("fact_sales").read()

    def reusable(self, df: DataFrame) -> DataFrame:
        return df


def open_tables(spark: SparkSession, data_dir: str) -> ExtractTables:
    """Open ``data_dir`` as a warehouse if it has a bronze layer, otherwise as an extract."""
    reader_cls = (
        WarehouseTables if Folder(spark, data_dir).has("bronze") else ExtractTables
    )
    return reader_cls(spark, data_dir)
