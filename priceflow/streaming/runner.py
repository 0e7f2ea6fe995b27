"""Run streaming queries with exactly-once writes to the store."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from priceflow.sources.scratch import scratch_scope
from priceflow.sources.store import PriceStore


@dataclass(frozen=True)
class TriggerConfig:
    """Micro-batch size and trigger interval. Without `interval`, the stream processes available data and stops."""

    files_per_batch: int = 1000
    interval: str | None = None


@dataclass(frozen=True)
class MicroBatch:
    """Identifies a micro-batch of a stream. Its `name` is stable when Spark replays the batch."""

    stream: str
    number: int

    @property
    def name(self) -> str:
        return f"{self.stream}-{self.number}"

    @property
    def is_first(self) -> bool:
        return self.number == 0


def start_stream(
    store: PriceStore,
    name: str,
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, MicroBatch], None],
    config: TriggerConfig,
) -> StreamingQuery:
    """Start a stream that calls `process_batch` on each micro-batch, resuming from the checkpoint in the store.

    On restart, Spark replays the unfinished batch with the same rows. Writes keyed by the batch name are
    idempotent, so processing resumes from where it was interrupted.
    """

    def run_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(store.spark):
            process_batch(batch_df, MicroBatch(name, batch_id))

    trigger = (
        {"processingTime": config.interval}
        if config.interval
        else {"availableNow": True}
    )
    return (
        stream_df.writeStream.option("checkpointLocation", store.path("progress", name))
        .foreachBatch(run_batch)
        .trigger(**trigger)
        .start()
    )
