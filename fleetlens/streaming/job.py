"""Base class for the streaming jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from fleetlens.session import session_settings

# Moved files keep their modification time, and by default Spark skips files over a week older than the newest.
_MAX_FILE_AGE = "36500d"


class StreamingJob(ABC):
    """Incrementally updates the tables in `output_dir` from the files in `landing_dir`, which must land atomically.

    The checkpoint is also stored in `output_dir`, so a new job on the same directories resumes where the previous
    one stopped. Spark may then replay the last batch with the same ID, so every job writes idempotently: a replayed
    batch overwrites its earlier output.
    """

    output_mode = "append"

    def __init__(
        self,
        spark: SparkSession,
        landing_dir: str,
        output_dir: str,
        files_per_batch: int = 1000,
    ):
        self.spark = spark
        self.landing_dir = landing_dir
        self.output_dir = output_dir
        self.files_per_batch = files_per_batch

    @abstractmethod
    def stream(self, reader: DataStreamReader) -> DataFrame:
        """Build the streaming DataFrame whose micro-batches are passed to `write_batch`."""

    @abstractmethod
    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's result as of the latest committed batch."""

    def settings(self) -> dict[str, str]:
        """Return session config overrides for this job's query only. The query captures them when it starts."""
        return {}

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start the query, polling every `interval` (e.g. '1 minute'). If omitted, process available files and stop."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        reader = self.spark.readStream.options(
            maxFilesPerTrigger=self.files_per_batch, maxFileAge=_MAX_FILE_AGE
        )
        with session_settings(self.spark, self.settings()):
            return (
                self.stream(reader)
                .writeStream.outputMode(self.output_mode)
                .option("checkpointLocation", f"{self.output_dir}/progress")
                .foreachBatch(self.write_batch)
                .trigger(**trigger)
                .start()
            )

    def catch_up(self) -> None:
        """Process all available files, then stop."""
        self.start().awaitTermination()
