"""Gold tables with one row per key: three dimension tables and the claims fact table."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from motorlake.insurance import claims, customers
from motorlake.insurance.feeds import CARS, CLAIMS, CUSTOMERS, POLICIES
from motorlake.operators.aggregate import keyed_max
from motorlake.operators.history import version_history
from motorlake.sources.landing import Feed


@dataclass(frozen=True)
class Dimension:
    """A table keyed by its first column, built by deduplicating a feed's silver rows column by column.

    Each column takes its maximum non-null value per key. This is not last-write-wins, so the result may not match any
    single source row. ``faster_maxima`` maps columns to cheaper SQL aggregates that are equivalent to ``max``.
    """

    name: str
    feed: Feed
    columns: Sequence[str]
    faster_maxima: Mapping[str, str] = field(default_factory=dict)

    @property
    def key(self) -> str:
        """The name of the primary key column."""
        return self.columns[0]

    def project(self, silver_df: DataFrame) -> DataFrame:
        """Select this table's columns from the silver rows."""
        return silver_df.select(*self.columns)

    def merge(self, silver_df: DataFrame) -> DataFrame:
        """Deduplicate to one row per key. Accepts silver rows or previously merged rows."""
        agg_overrides = {
            name: expr(max_expr) for name, max_expr in self.faster_maxima.items()
        }
        return keyed_max(self.project(silver_df), self.key, agg_overrides)

    def history(self, silver_df: DataFrame) -> DataFrame:
        """Return each key's version history by load time, preserving the versions that ``merge`` would combine."""
        return version_history(
            silver_df.select(*self.columns, "load_timestamp"),
            self.key,
            "load_timestamp",
        )


DIM_CUSTOMERS = Dimension("dim_customers", CUSTOMERS, customers.SILVER_COLUMNS)
DIM_CARS = Dimension("dim_cars", CARS, tuple(CARS.columns))
DIM_POLICY = Dimension("dim_policy", POLICIES, tuple(POLICIES.columns))

# max() on a string column forces a sort aggregate. claim_rejected is always Y or N, so it can be aggregated as a
# boolean, which lets the many reports that need no other string column use a hash aggregate.
FACT_CLAIMS = Dimension(
    "fact_claims",
    CLAIMS,
    claims.SILVER_COLUMNS,
    {"claim_rejected": "IF(max(claim_rejected = 'Y'), 'Y', 'N')"},
)

KEYED_TABLES = (DIM_CUSTOMERS, DIM_CARS, DIM_POLICY, FACT_CLAIMS)
