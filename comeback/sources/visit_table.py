"""A table of visit data, maintained by incrementally upserting update deliveries."""

from collections.abc import Callable
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from comeback.functions import exprs
from comeback.functions.dates import floor_div
from comeback.functions.visits import VISIT_KEY
from comeback.operators.joins import broadcast_if_small, lookup_join
from comeback.operators.updates import get_latest_updates, with_null_update_version
from comeback.sources import files
from comeback.sources.tables import Table, UpsertTable

DELIVERIES_PER_BATCH = 250

# Updates received in the same hourly window count as one delivery.
_DELIVERY_WINDOW_SECONDS = 3_600
_DELIVERY_WINDOW_EXPR = f"{floor_div('unix_seconds(received_at)', _DELIVERY_WINDOW_SECONDS)} * {_DELIVERY_WINDOW_SECONDS}"


class VisitTable:
    """A base table plus separately stored updates, each overriding all base rows for its visit.

    Applying or compacting updates never rewrites the base, and replacing the base keeps them.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.base = Table(spark, path)
        self.updates = UpsertTable(spark, f"{path}_updates", get_latest_updates)

    def apply(
        self,
        updates_df: DataFrame,
        deliveries_per_batch: int = DELIVERIES_PER_BATCH,
        convert: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> None:
        """Upsert new or changed deliveries, using at least two batches if several are pending.

        `convert` maps each visit's latest update in a batch to one output row with the same key
        and update version. Each batch is committed atomically with its delivery fingerprints.
        """
        if deliveries_per_batch < 1:
            raise ValueError("A batch must hold at least one delivery")
        checksum_aggs = exprs(
            "count(*)", "sum(CAST(xxhash64(update_id) AS DECIMAL(20, 0)))"
        )
        deliveries = (
            updates_df.groupBy(expr(f"{_DELIVERY_WINDOW_EXPR} AS start"))
            .agg(*checksum_aggs)
            .collect()
        )
        applied = self.updates.parts.sources()
        pending = sorted(
            delivery
            for delivery in deliveries
            if files.digest(*delivery) not in applied
        )
        for batch in batched(
            pending, min(deliveries_per_batch, -(-len(pending) // 2) or 1)
        ):
            batch_df = updates_df.filter(
                f"received_at >= timestamp_seconds({batch[0].start})"
                f" AND received_at < timestamp_seconds({batch[-1].start + _DELIVERY_WINDOW_SECONDS})"
                f" AND {_DELIVERY_WINDOW_EXPR} IN ({', '.join(str(delivery.start) for delivery in batch)})"
            )
            fingerprints = [files.digest(*delivery) for delivery in batch]
            self.updates.upsert(
                convert(get_latest_updates(batch_df)), sources=fingerprints
            )

    def read(self, *columns: str) -> DataFrame:
        """Read the current rows with their update version, which is null if never updated.

        If given, the `columns` SQL expressions are projected before merging and must include the
        visit key and update version.
        """
        base_df = with_null_update_version(self.base.read()).selectExpr(
            *(columns or ["*"])
        )
        if not self.updates.parts.exists():
            return base_df
        unchanged_df = self.untouched(base_df, self.updates.parts.read())
        return self.updates.read(*columns).unionByName(
            unchanged_df, allowMissingColumns=True
        )

    @staticmethod
    def untouched(df: DataFrame, updates_df: DataFrame) -> DataFrame:
        """Return the rows of a batch or streaming DataFrame whose visit has no update."""
        updated_keys_df = broadcast_if_small(updates_df.select(*VISIT_KEY).distinct())
        return lookup_join(df, updated_keys_df, VISIT_KEY, "left_anti")
