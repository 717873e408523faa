"""Apply micro-batches to stored tables with exactly-once semantics.

The jobs use no watermarks, so late data is never dropped. State for individual campaigns, updates and clicks is
therefore unbounded, and is kept in Parquet tables rather than in executor memory.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from adtally.sources.incremental import IncrementalStore
from adtally.sources.store import Tables


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame and the ``step`` function that writes new table versions for each micro-batch.

    The versions are published atomically with the batch id. A batch that fails before publishing leaves no visible
    changes and is reprocessed; one that fails afterwards is skipped on replay. Each job needs its own store.
    """

    stream: DataFrame
    step: Callable[[DataFrame, IncrementalStore], Tables]
    output_mode: str = "append"

    def start(
        self, store: IncrementalStore, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the job. Without a ``trigger_interval``, it processes all available data and stops."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            if batch_id > store.notes.get("batch_id", -1):
                store.publish(self.step(batch_df, store), batch_id=batch_id)
            else:
                # Evaluate the replayed batch anyway: a stateful query only commits its state when the batch is computed.
                batch_df.write.format("noop").mode("append").save()

        writer = self.stream.writeStream.outputMode(self.output_mode)
        writer = (
            writer.trigger(processingTime=trigger_interval)
            if trigger_interval
            else writer.trigger(availableNow=True)
        )
        return (
            writer.option("checkpointLocation", store.path("_checkpoint"))
            .foreachBatch(process_batch)
            .start()
        )

    def catch_up(self, store: IncrementalStore) -> IncrementalStore:
        """Process all available data and return the store. If no data has ever arrived, publish empty tables."""
        self.start(store).awaitTermination()
        if not store.tables:
            empty_df = store.spark.createDataFrame([], self.stream.schema).filter(
                F.lit(False)
            )
            store.publish(self.step(empty_df, store))
        return store
