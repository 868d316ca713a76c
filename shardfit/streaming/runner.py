"""Run a streaming DataFrame through a micro-batch handler until the input is drained."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def drain(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
          output_mode: str = "append") -> None:
    """Process everything available now, one handler call per micro-batch.

    ``checkpoint`` holds the stream's offsets and state; running again with the same
    checkpoint resumes after the last committed micro-batch.  Keyed state is kept
    in RocksDB, on the executors' disks, so it may outgrow their memory.
    """
    conf = stream.sparkSession.conf
    before = conf.get(STATE_STORE, None)
    conf.set(STATE_STORE, ROCKSDB)
    try:
        query = (
            stream.writeStream.outputMode(output_mode)
            .foreachBatch(handler)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )
    finally:
        conf.unset(STATE_STORE) if before is None else conf.set(STATE_STORE, before)
    query.awaitTermination()
    exc = query.exception()
    if exc is not None:
        raise exc
