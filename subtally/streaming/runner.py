"""Write a stream to a warehouse, applying each micro-batch exactly once."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from subtally.sources import Transaction, Warehouse

BatchHandler = Callable[[Transaction, DataFrame], None]

COALESCE_CACHED_SETTING = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"


def run_stream(
    stream: DataFrame,
    process_batch: BatchHandler,
    warehouse: Warehouse,
    table: str,
    trigger_interval: str | None = None,
) -> DataFrame:
    """Apply ``process_batch`` to each micro-batch and return ``table`` when the query ends.

    The batch ID is committed atomically with the batch's changes. If Spark stops before
    checkpointing a batch and later replays it, the stored ID causes the replay to be skipped.
    """
    last_batch_key = f"last_batch_of_{table}"

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        # Let AQE coalesce the partitions of small cached batches, in the stream's session only.
        batch.sparkSession.conf.set(COALESCE_CACHED_SETTING, "true")
        with warehouse.in_session(batch.sparkSession).transaction() as txn:
            if batch_id > txn.notes.get(last_batch_key, -1):
                process_batch(txn, batch)
                txn.notes[last_batch_key] = batch_id

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    query = (
        stream.writeStream.foreachBatch(commit_batch)
        .option("checkpointLocation", warehouse.storage.url(f"_streams/{table}"))
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()

    with warehouse.transaction() as txn:
        if table not in txn:
            process_batch(
                txn, warehouse.spark.createDataFrame([], stream.schema).limit(0)
            )
    return txn.table(table)
