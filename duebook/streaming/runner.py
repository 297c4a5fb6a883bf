"""Write a stream to a stored table with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from duebook.session import defaults
from duebook.storage.files import HadoopPath
from duebook.storage.published import AppendOnlyTable, KeyedTable

FILES_PER_BATCH = 1000

# State grows unbounded without a watermark, so keep it in RocksDB rather than on the JVM heap.
_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
_STATE_STORE_CONF = {
    f"{_STATE_STORE_PREFIX}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE_PREFIX}.rocksdb.trackTotalNumberOfRows": "false",
}


def process_available_batches(
    stream_df: DataFrame,
    table: AppendOnlyTable | KeyedTable,
    write_batch: Callable[[DataFrame, int], None],
) -> DataFrame:
    """Write all available micro-batches to ``table`` with ``write_batch`` and return its contents.

    After a restart, the last batch may be replayed with the same rows and batch ID. If no data has
    arrived yet, the table is initialized with an empty batch with ID -1.
    """
    spark = stream_df.sparkSession
    table_dir = HadoopPath(spark, table.folder)
    checkpoint_dir = table_dir / "_progress"
    if not checkpoint_dir.exists() and table_dir.names():
        # Batch IDs would restart at 0, and the table would treat them as already committed.
        raise FileNotFoundError(
            f"{table_dir.path} is in use but holds no stream's progress"
        )
    query = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint_dir.path)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if not table.exists():
        write_batch(spark.createDataFrame([], stream_df.schema), -1)
    return table.read()


def upsert_streaming_aggregate(
    aggregate_df: DataFrame, table_dir: str, key_columns: Sequence[str]
) -> DataFrame:
    """Upsert the changed rows of a streaming aggregate into the table in ``table_dir``."""
    spark = aggregate_df.sparkSession
    table = KeyedTable(spark, table_dir, key_columns)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.has_batch(batch_id):
            # Replay of a committed batch. It must still run, or Spark would not save its state.
            batch_df.write.format("noop").mode("append").save()
        else:
            table.upsert(batch_df, batch_id)

    with defaults(spark, _STATE_STORE_CONF):
        return process_available_batches(aggregate_df, table, upsert_batch)
