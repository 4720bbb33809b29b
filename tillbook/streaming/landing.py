"""The landing zone for incoming files, with helpers to run streaming queries over them."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillbook.storage.warehouse import Warehouse


@dataclass(frozen=True)
class LandingZone:
    """A directory of incoming Parquet files, with one subdirectory per table.

    Without a trigger `interval`, such as "5 minutes", a stream processes the available files and stops, which suits a
    scheduled job. In both modes it resumes from its checkpoint on restart.
    """

    folder: str
    files_per_batch: int | None = None
    interval: str | None = None

    def read(self, spark: SparkSession, table_name: str, schema: str) -> DataFrame:
        """Read a table's incoming files as a stream, oldest first."""
        reader = spark.readStream.schema(schema)
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        return reader.parquet(f"{self.folder}/{table_name}")

    def start(
        self,
        stream_df: DataFrame,
        warehouse: Warehouse,
        name: str,
        process_batch: Callable[[DataFrame, int], None],
    ) -> StreamingQuery:
        """Start a query that calls `process_batch` with each micro-batch of new or updated rows and its batch id."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            stream_df.writeStream.foreachBatch(process_batch)
            .outputMode("update")
            .option("checkpointLocation", warehouse.stream_progress(name))
            .trigger(**trigger)
            .start()
        )
