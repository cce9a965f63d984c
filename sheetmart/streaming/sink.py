"""Exactly-once delivery of micro-batches to a warehouse."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from sheetmart.sources.scratch import scratch_scope
from sheetmart.sources.warehouse import Transaction, Warehouse


@dataclass(frozen=True)
class StreamSink:
    """The target warehouse and trigger of a streaming query.

    If `every` is a trigger interval such as "5 minutes", the query runs until stopped. Otherwise it
    processes the available data and returns, and the next run resumes from the checkpoint.
    """

    warehouse: Warehouse
    every: str | None = None

    def run(
        self,
        table_name: str,
        stream: DataFrame,
        write_batch: Callable[[Transaction, DataFrame], None],
        output_mode: str = "append",
    ) -> DataFrame:
        """Call `write_batch` for each micro-batch and return the table once the query terminates.

        Each transaction records its batch ID, so a batch replayed after a restart is not written
        twice. The checkpoint is stored in the warehouse because neither is valid without the other.
        """
        warehouse = self.warehouse
        progress_key = f"stream_{table_name}"

        def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
            if (
                progress_key in warehouse.progress
                and batch_id <= warehouse.progress[progress_key]
            ):
                # Stateful operators only commit their state when the batch is consumed.
                batch_df.write.format("noop").mode("append").save()
                return
            with scratch_scope(warehouse.spark), warehouse.transaction() as txn:
                write_batch(txn, batch_df)
                txn.progress[progress_key] = batch_id

        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        writer = (
            stream.writeStream.outputMode(output_mode)
            .foreachBatch(commit_batch)
            .trigger(**trigger)
        )
        query = writer.start(
            checkpointLocation=f"{warehouse.path}/_checkpoints/{table_name}"
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()
        if progress_key not in warehouse.progress:
            # No data has arrived yet. Commit an empty batch so that the tables exist for readers.
            commit_batch(
                warehouse.spark.createDataFrame([], stream.schema).limit(0), -1
            )
        return warehouse.read(table_name)
