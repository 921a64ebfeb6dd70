"""Per-key version and event histories that tolerate skewed keys."""

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lag,
    lead,
    lit,
    row_number,
    struct,
    unix_date,
    when,
    zeroifnull,
)

from motorlake.functions.dates import utc_date
from motorlake.operators.joins import splittable_join
from motorlake.session import shuffle_partitions, materialize

# Owners with more than MAX_EVENTS_PER_WINDOW events are treated as skewed. Each of their days is split into at most
# MAX_ID_RANGES buckets.
MAX_EVENTS_PER_WINDOW = 500_000
MAX_ID_RANGES = 1000


def version_history(df: DataFrame, key: str, timestamp_col: str) -> DataFrame:
    """Build an SCD Type 2 history with a one-based ``version_no``, ``valid_from`` and ``valid_to`` (null if current).

    The latest record of each UTC day defines that day's state, with ties broken by the greatest attribute values. Each
    window partition therefore holds one row per day rather than per record. An unchanged state creates no new version.
    """
    state = struct(
        *(name for name in df.columns if name not in (key, timestamp_col))
    ).alias("state")
    version_window = Window.partitionBy(key).orderBy("valid_from")
    return (
        df.groupBy(key, utc_date(col(timestamp_col)).alias("valid_from"))
        .agg(F.max(struct(timestamp_col, state))["state"].alias("state"))
        .withColumn(
            "repeats", lag("state").over(version_window).eqNullSafe(col("state"))
        )
        .filter("NOT repeats")
        .select(
            key,
            row_number().over(version_window).alias("version_no"),
            "state.*",
            "valid_from",
            lead("valid_from").over(version_window).alias("valid_to"),
        )
    )


def event_history(events_df: DataFrame, lookback_days: int) -> DataFrame:
    """Number each owner's events by day and id, and add rolling aggregates over the preceding days.

    ``events_df`` must have a unique numeric ``event_id``, ``owner``, ``day`` and ``amount``, all non-null. The result
    adds a one-based ``event_no``, ``days_since_previous``, and ``prior_events`` and ``prior_amount`` covering 1 to
    ``lookback_days`` days earlier.

    A window partitioned by owner would send all of a fleet's events to one task, so skewed owners are bucketed first.
    """
    events_df = materialize(events_df, "events")
    owner_counts_df = events_df.groupBy("owner").count()
    skewed_owners_df = materialize(
        owner_counts_df.filter(col("count") > MAX_EVENTS_PER_WINDOW).select("owner"),
        "crowded-owners",
    )

    single_event_bucket_cols = {
        "events": lit(1),
        "total": col("amount"),
        "place": lit(1),
    }
    unskewed_df = splittable_join(
        events_df, skewed_owners_df, "owner", how="left_anti"
    ).withColumns(single_event_bucket_cols)
    ranked_df = _with_prior_bucket_totals(unskewed_df, "event_id", lookback_days)
    if not skewed_owners_df.isEmpty():
        bucketed_df = _bucket_events(
            splittable_join(events_df, skewed_owners_df, "owner"), lookback_days
        )
        ranked_df = ranked_df.unionByName(bucketed_df)

    rank_in_bucket = col("place")
    return ranked_df.select(
        *events_df.columns,
        (col("events_before") + rank_in_bucket).alias("event_no"),
        when(rank_in_bucket == 1, col("gap")).otherwise(0).alias("days_since_previous"),
        "prior_events",
        "prior_amount",
    )


def _bucket_events(events_df: DataFrame, lookback_days: int) -> DataFrame:
    """Bucket events by owner, day and id range, adding the rank within the bucket (``place``) and bucket aggregates.

    The per-owner window then processes one row per bucket, and events are ranked only within their bucket. The id
    ranges are quantiles, so each bucket holds a small fraction of the events even if all share one owner and day.
    """
    bucket_cols = ["owner", "day", "id_range"]
    bucketed_df = _with_id_range(
        events_df, min(shuffle_partitions(events_df.sparkSession), MAX_ID_RANGES)
    )
    buckets_df = bucketed_df.groupBy(*bucket_cols).agg(
        count("*").alias("events"), F.sum("amount").alias("total")
    )
    return (
        bucketed_df.withColumn(
            "place",
            row_number().over(Window.partitionBy(*bucket_cols).orderBy("event_id")),
        )
        .join(
            _with_prior_bucket_totals(buckets_df, "id_range", lookback_days),
            bucket_cols,
        )
        .drop("id_range")
    )


def _with_prior_bucket_totals(
    buckets_df: DataFrame, tiebreak_col: str, lookback_days: int
) -> DataFrame:
    """Add running and lookback aggregates over each owner's preceding buckets. Requires ``events`` and ``total``."""
    day_no = col("day_no")
    owner_window = Window.partitionBy("owner")
    preceding_window = owner_window.orderBy(day_no, tiebreak_col).rowsBetween(
        Window.unboundedPreceding, -1
    )
    lookback_window = owner_window.orderBy(day_no).rangeBetween(-lookback_days, -1)
    return buckets_df.withColumn("day_no", unix_date("day")).select(
        "*",
        zeroifnull(F.sum("events").over(preceding_window)).alias("events_before"),
        (day_no - F.max(day_no).over(preceding_window)).alias("gap"),
        zeroifnull(F.sum("events").over(lookback_window)).alias("prior_events"),
        zeroifnull(F.sum("total").over(lookback_window)).alias("prior_amount"),
    )


def _with_id_range(events_df: DataFrame, num_ranges: int) -> DataFrame:
    probabilities = [i / num_ranges for i in range(1, num_ranges + 1)]
    boundaries = sorted(
        set(events_df.approxQuantile("event_id", probabilities, 0.25 / num_ranges))
    ) or [0.0]
    bucketizer = Bucketizer(
        splits=[float("-inf"), *boundaries, float("inf")],
        inputCol="event_id",
        outputCol="id_range",
    )
    return bucketizer.transform(events_df)
