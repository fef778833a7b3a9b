"""Start and stop streaming queries that write to a warehouse.

Spark may redeliver a micro-batch after a failure. Every job here merges by key and commits once
per batch, so reprocessing is idempotent.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from contextlib import suppress
from threading import Event

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillhouse.sources.scratch import materialize, scratch_scope
from tillhouse.sources.warehouse import ConcurrentWriteError, Warehouse

Job = StreamingQuery | Sequence[StreamingQuery]

# Maximum attempts per micro-batch when concurrent commits from other jobs cause write conflicts.
_MAX_ATTEMPTS = 5


def start_stream(
    name: str,
    stream: DataFrame,
    warehouse: Warehouse,
    apply_batch: Callable[[DataFrame], object],
    interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call ``apply_batch`` on each materialized micro-batch in its own warehouse transaction.

    With a trigger ``interval`` such as "5 minutes", the query runs until stopped; without one, it
    terminates after processing all available data. The checkpoint is stored in the warehouse under
    ``name``, so restarting with the same name resumes from it.
    """

    def write_batch(batch: DataFrame, _: int) -> None:
        with scratch_scope(warehouse.spark):
            materialized_batch = materialize(batch, warehouse.spark)
            for _ in range(_MAX_ATTEMPTS - 1):
                with suppress(ConcurrentWriteError):
                    return commit_batch(materialized_batch)
            commit_batch(materialized_batch)

    def commit_batch(materialized_batch: DataFrame) -> None:
        with warehouse.transaction():
            apply_batch(materialized_batch)

    trigger = (
        {"availableNow": True} if interval is None else {"processingTime": interval}
    )
    return (
        stream.writeStream.foreachBatch(write_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", f"{warehouse.root}/streams/{name}")
        .trigger(**trigger)
        .start()
    )


def run_until(stop_event: Event, job: Job, check_seconds: float = 0.2) -> None:
    """Block until the job terminates or ``stop_event`` is set, letting in-flight batches finish.

    If one of its queries fails, the others are stopped and the error is raised.
    """
    queries = [job] if isinstance(job, StreamingQuery) else job
    try:
        while not stop_event.is_set():
            if all([query.awaitTermination(check_seconds) for query in queries]):
                return
        for query in queries:
            completed_batch_id = _last_batch_id(query)
            while (
                query.status["isTriggerActive"]
                and _last_batch_id(query) == completed_batch_id
            ):
                if query.awaitTermination(check_seconds):
                    break
    finally:
        for query in queries:
            query.stop()


def _last_batch_id(query: StreamingQuery) -> int | None:
    progress = query.lastProgress
    return None if progress is None else progress["batchId"]
