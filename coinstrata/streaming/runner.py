"""Storage layout, triggers and recovery behaviour shared by all streaming jobs.

No job sets a watermark, because late data is always accepted. Spark's state would then grow without
bound, so jobs keep their state in time-partitioned tables and read only the dates or hours that a
batch affects. On restart Spark replays the unfinished batch, which is safe because batch processing
is idempotent. A job's checkpoint and tables must be kept or deleted together.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from coinstrata.sources.lake import Lake
from coinstrata.sources.table import Table


@dataclass(frozen=True)
class StreamJob:
    """A named streaming job with its own directory in the lake."""

    lake: Lake
    name: str

    def state_table(
        self,
        name: str,
        schema: StructType,
        partition_by: str | None = None,
        **table_options: str,
    ) -> Table:
        """Return a table for state kept between batches, stored next to the job's checkpoint."""
        return Table(
            self.lake.spark, self._path(name), schema, partition_by, **table_options
        )

    def start(
        self,
        stream: DataFrame,
        process_batch: Callable[[DataFrame, int], object],
        interval: str | None,
    ) -> StreamingQuery:
        """Trigger every ``interval`` (e.g. '1 hour'); if None, process available data and stop."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            stream.writeStream.outputMode("update")
            .foreachBatch(process_batch)
            .option("checkpointLocation", self._path("checkpoint"))
            .trigger(**trigger)
            .start()
        )

    def _path(self, name: str) -> str:
        return self.lake.path(f"streams/{self.name}/{name}")
