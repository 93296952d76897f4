"""Load delivered rows as they stream in.

Each micro-batch is one batch load into the store: new types are registered, rows are
validated, the first arrival per key wins within the batch and only keys the store does not
hold are appended. A replayed micro-batch therefore adds nothing, and together with the
stream checkpoint a restart neither loses nor repeats rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ..plans.jobs import ingest_events
from ..plans.store import ChurnStore


def start_stream_ingest(raw_stream: DataFrame, store: ChurnStore, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    def load(batch: DataFrame, batch_id: int) -> None:
        # The load computes its delivery only once, so the batch needn't be kept; an empty one adds nothing.
        ingest_events(store, batch)

    writer = raw_stream.writeStream.foreachBatch(load).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()
