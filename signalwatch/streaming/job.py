"""Run incremental jobs on Structured Streaming.

Each micro-batch is committed as one load. State is kept in the job's tables rather than in Spark's
state store, which can only evict old keys with a watermark and would then drop late data. With
this design, the cost of a batch depends on the time ranges it affects, and no rows are dropped.
"""

import uuid
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from signalwatch.plans.incremental import IncrementalJob
from signalwatch.sources.tables import read_table
from signalwatch.streaming.feeds import MAX_DELIVERIES, replay_feed
from signalwatch.tuning import briefly_set


class StreamJob(IncrementalJob):
    """An incremental job on a stream of ``source`` rows, which may be out of order or duplicated.

    The ledger makes micro-batch retries idempotent, and allows replays and a live feed to run one
    after another against the same output directory.
    """

    source: ClassVar[str]

    def final_result(self) -> DataFrame:
        """Return the result as if the feed ended now, including any buffered rows."""
        return self.result()

    def start(self, stream_df: DataFrame, **trigger: str | bool) -> StreamingQuery:
        """Start or resume the job, passing any keyword arguments to ``DataStreamWriter.trigger``."""
        return self._start(stream_df, self.path("checkpoint"), trigger)

    def run_available(self, stream_df: DataFrame) -> None:
        """Process all currently available data, then stop."""
        _await_and_stop(self.start(stream_df, availableNow=True))

    def replay(self, data_dir: str, deliveries: int | None = None) -> DataFrame:
        """Replay the input table's unprocessed rows through the job and return the final result."""
        source_df = read_table(self.spark, data_dir, self.source)
        unprocessed_df = source_df.join(self.ledger.read(), self.row_id, "left_anti")
        replay_dir = self.path(f"replay-{uuid.uuid4().hex}")
        order_by = [self.arrival, self.row_id]
        stream_df = replay_feed(
            unprocessed_df, self.source, order_by, f"{replay_dir}/feed", deliveries
        )
        input_files = (
            self.spark.read.schema(unprocessed_df.schema)
            .parquet(f"{replay_dir}/feed")
            .inputFiles()
        )
        files_per_batch = len(input_files) // (deliveries or MAX_DELIVERIES)
        cores = self.spark.sparkContext.defaultParallelism
        with briefly_set(
            self.spark, {"spark.sql.shuffle.partitions": max(files_per_batch, cores)}
        ):
            query = self._start(
                stream_df, f"{replay_dir}/checkpoint", {"availableNow": True}
            )
        _await_and_stop(query)
        return self.final_result()

    def _start(
        self, stream_df: DataFrame, checkpoint_dir: str, trigger: dict
    ) -> StreamingQuery:
        valid_df = self.usable(stream_df)
        writer = valid_df.writeStream.foreachBatch(
            lambda batch_df, _batch_id: self.load_usable(batch_df)
        )
        writer = writer.trigger(**trigger) if trigger else writer
        return writer.option("checkpointLocation", checkpoint_dir).start()


def _await_and_stop(query: StreamingQuery) -> None:
    try:
        query.awaitTermination()
    finally:
        query.stop()
