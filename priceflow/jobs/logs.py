"""Maintain audit logs of unresolved issues, such as rejected rows and missing days."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from priceflow.sources.store import PriceStore
from priceflow.tables import Table


def update_log(
    store: PriceStore,
    log: Table,
    entries: DataFrame,
    examined: DataFrame,
    batch: str = "",
    broadcast: bool = True,
) -> None:
    """Replace the log's entries for the keys in `examined` with `entries`.

    Only new and changed entries are upserted, and resolved entries are deleted. The log scan is limited to the
    range of the first key column in `examined`. Jobs that repeatedly scan the whole log should disable
    `broadcast`, or Spark may collect the log to the driver each time.
    """

    def with_join_hint(df: DataFrame) -> DataFrame:
        return df if broadcast else df.hint("merge")

    key_cols = list(log.upsert_key)
    with store.claim(log):
        resolved = None
        if store.has(log):
            min_key, max_key = examined.agg(
                F.min(key_cols[0]), F.max(key_cols[0])
            ).first()
            existing = store.read(log).filter(
                F.col(key_cols[0]).between(min_key, max_key)
            )
            resolved = existing.join(
                with_join_hint(entries), key_cols, "left_anti"
            ).join(with_join_hint(examined), key_cols, "left_semi")
            entry_struct = F.struct(*entries.columns)
            logged_entries = with_join_hint(
                existing.select(entry_struct.alias("_logged"))
            )
            entries = entries.join(
                logged_entries, entry_struct == F.col("_logged"), "left_anti"
            ).distinct()
        store.upsert(log, entries, batch, withdrawn=resolved)
