"""Run a warehouse step on each micro-batch of a stream with exactly-once semantics."""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from functools import partial, wraps

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillhouse.files import HadoopFolder
from tillhouse.operators.constraints import require
from tillhouse.plans.runs import Counts, Run
from tillhouse.session import tuned
from tillhouse.sources.warehouse import Transaction, Warehouse


@dataclass(frozen=True)
class StreamJob:
    """A streaming source and the steps to run on each micro-batch.

    Spark replays a batch if the query stopped before checkpointing it as complete. The batch id is committed in the
    same transaction as its rows, so the step is not applied twice.

    Attributes:
        name: Step name in the run log. The checkpoint is stored in the warehouse under ``_streams/<feed>/<name>``.
        source: The streaming DataFrame.
        step: Takes a transaction and a batch, and returns row counts.
        then: Downstream steps, keyed by name, run after each batch. They must maintain their own bookmarks.
        output_mode: Use ``update`` if the source is an aggregation.
    """

    name: str
    source: DataFrame
    step: Callable[[Transaction, DataFrame], Counts]
    then: Mapping[str, Callable[[Transaction], Counts]] = field(default_factory=dict)
    output_mode: str = "append"

    def start(
        self, warehouse: Warehouse, every: str | None = None, feed: str = Run.feed
    ) -> StreamingQuery:
        """Start or resume the stream with trigger interval ``every`` (e.g. "1 hour"). If unset, stop once caught up."""
        checkpoint = HadoopFolder(
            warehouse.spark, f"{warehouse.root}/_streams/{feed}/{self.name}"
        )
        writer = self.source.writeStream.outputMode(self.output_mode).option(
            "checkpointLocation", checkpoint.path
        )
        writer = (
            writer.trigger(processingTime=every)
            if every
            else writer.trigger(availableNow=True)
        )
        return writer.foreachBatch(
            partial(self._handle, warehouse, feed, checkpoint)
        ).start()

    def drain(self, warehouse: Warehouse) -> None:
        """Process all data that has arrived since the last run, then stop."""
        with tuned(warehouse.spark):
            self.start(warehouse).awaitTermination()

    def _handle(
        self,
        warehouse: Warehouse,
        feed: str,
        checkpoint: HadoopFolder,
        batch_df: DataFrame,
        batch_id: int,
    ) -> None:
        # Batch ids restart if the checkpoint is lost. The stream id changes too, so use it to key the bookmark.
        stream_id = uuid.UUID(json.loads(checkpoint.read("metadata"))["id"])
        bookmark_name = f"batches of stream {stream_id}"

        @wraps(self.step)
        def apply_once(tx: Transaction) -> Counts:
            require(
                tx.mark(bookmark_name) <= batch_id,
                f"another process is running the stream {self.name}",
            )
            tx.set_mark(bookmark_name, batch_id + 1)
            return self.step(tx, batch_df)

        run = Run(warehouse, feed, load_id=str(uuid.uuid5(stream_id, str(batch_id))))
        if warehouse.snapshot().mark(bookmark_name) <= batch_id:
            run.step(self.name, apply_once)
        else:
            # A replayed batch must still be evaluated, or Spark will not save the state of a stateful query.
            batch_df.write.format("noop").mode("append").save()
        for name, step in self.then.items():
            run.step(name, step)
