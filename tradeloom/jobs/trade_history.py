"""Merge-on-read trade history: changes are appended cheaply and compacted into the transactions table in bulk.

Even a few changes can span many date partitions, so applying them immediately would rewrite much of the table.
Instead, they are appended to a separate table, applied on every read through this module, and compacted periodically.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tradeloom.operators.bitemporal import CHANGE_TYPES, apply_changes
from tradeloom.operators.joins import semi_join, anti_join
from tradeloom.schemas import TRADE_FACTS
from tradeloom.scratch import materialize
from tradeloom.sources.warehouse import (
    CLOSED_ORIGINALS,
    COMPACTED_CHANGES,
    PENDING_CHANGES,
    TRANSACTIONS,
    Warehouse,
)


@dataclass(frozen=True)
class TradeHistory:
    """A warehouse's transactions table combined with its change log.

    The result equals applying the whole change log at once, regardless of batching, ordering, replays or compaction.
    """

    warehouse: Warehouse

    def amend(self, changes: DataFrame) -> None:
        """Append inserts, corrections and deletes to the pending changes table. No other table is read or written."""
        valid_changes = changes.filter(col("change_type").isin(*CHANGE_TYPES))
        self.warehouse.table(PENDING_CHANGES).append(valid_changes)

    def read(self) -> DataFrame:
        """Return all trade versions with pending changes applied."""
        transactions = self.warehouse.table(TRANSACTIONS)
        changes = self.warehouse.table(PENDING_CHANGES).read()
        ids = changes.select("transaction_id")
        affected_df = transactions.read(transactions.partitions_with(ids))
        amended_df = apply_changes(*self._originals_and_changes(affected_df, changes))
        return anti_join(transactions.read(), ids).unionByName(amended_df)

    def fold(self) -> None:
        """Compact pending changes into the transactions table so SQL queries see them. Safe to rerun if interrupted."""
        transactions, pending_table, compacted_table, closed_originals_table = map(
            self.warehouse.table,
            (TRANSACTIONS, PENDING_CHANGES, COMPACTED_CHANGES, CLOSED_ORIGINALS),
        )
        transactions.recover()
        changes = pending_table.read()
        if changes.isEmpty():
            return
        ids = changes.select("transaction_id")
        partitions = transactions.partitions_with(ids)
        originals, all_changes = self._originals_and_changes(
            transactions.read(partitions), changes
        )
        amended_df = materialize(
            apply_changes(originals, all_changes), "amended-history"
        )
        # A change recorded at an original version's start is a replay, and must not later be mistaken for its source.
        replay_keys = originals.select(
            "transaction_id", col("transaction_from").alias("recorded_at")
        )
        # Write both auxiliary tables first: entries not yet reflected in the transactions table are harmless.
        compacted_table.append(anti_join(changes.distinct(), replay_keys))
        closed_originals_table.append(anti_join(originals, amended_df))
        transactions.merge(amended_df, ids, partitions)
        pending_table.create()

    def _originals_and_changes(
        self, existing_df: DataFrame, pending_df: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Return the original versions (not created by a change) and full change log of trades with pending changes.

        Deletes do not create a version, so a late-arriving change can only be ordered against the earlier changes.
        """
        ids = pending_df.select("transaction_id")
        prior_df = materialize(
            semi_join(self.warehouse.table(COMPACTED_CHANGES).read(), ids),
            "earlier-changes",
        )
        upserts = prior_df.filter(col("change_type") != "delete").withColumnRenamed(
            "recorded_at", "transaction_from"
        )
        originals = anti_join(
            semi_join(existing_df, ids),
            upserts.select(*TRADE_FACTS.names, "transaction_from"),
        )
        return materialize(originals, "original-versions"), prior_df.unionByName(
            pending_df
        )
