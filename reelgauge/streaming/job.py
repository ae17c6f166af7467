"""Base class for streaming jobs.

Records can arrive months late and must still be counted, so state cannot be expired with a watermark. A correction
must also be able to retract a video from its previous group. The jobs therefore keep their state in versioned tables
and update it per micro-batch with ordinary DataFrame code, which also allows map-side aggregation of hot keys before
any shuffle. State that grows with the data is bucketed, and each batch reads only the buckets that its keys map to.
"""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from reelgauge.sources import files
from reelgauge.workspace import releasing


class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoint in ``folder``. A new job on the same folder resumes it."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch. Must be idempotent, because Spark can replay the last batch after a restart."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's stored result as of the last completed batch."""

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Trigger a batch every ``interval``, such as '5 minutes'. If omitted, process the available data and stop."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = stream_df.writeStream.foreachBatch(self._process_and_release).trigger(
            **trigger
        )
        return writer.option(
            "checkpointLocation", files.join_path(self.folder, "progress")
        ).start()

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all data that has arrived since the last run and return the result."""
        self.start(stream_df).awaitTermination()
        return self.result()

    def _process_and_release(self, batch_df: DataFrame, batch_id: int) -> None:
        with releasing():
            self.process(batch_df, batch_id)
