"""Streaming sinks that write micro-batches to a store with exactly-once semantics."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from quarterbook.scratch import checkpoint
from quarterbook.sources.store import Draft, Store, Table

BatchWriter = Callable[[DataFrame, Draft], None]


def write_updates(
    aggregated_df: DataFrame,
    store: Store,
    name: str,
    write_batch: BatchWriter,
    every: str | None = None,
) -> StreamingQuery:
    """Pass the updated rows of a streaming aggregation to ``write_batch`` and commit its output.

    The rows hold current values, so replaying a batch after a restart is idempotent. If ``every`` is a trigger
    interval such as ``"5 minutes"``, the query keeps running; otherwise it stops after processing available data.
    """

    def commit_batch(updates_df: DataFrame, _batch_id: int) -> None:
        with store.publish() as draft:
            # Checkpoint the batch, or every action on it would update the aggregation state again.
            write_batch(checkpoint(updates_df), draft)

    return _start(
        aggregated_df.writeStream.outputMode("update").foreachBatch(commit_batch),
        store,
        name,
        every,
    )


def write_batches(
    stream_df: DataFrame,
    store: Store,
    name: str,
    write_batch: BatchWriter,
    every: str | None = None,
) -> StreamingQuery:
    """Pass each micro-batch to ``write_batch`` and commit its output exactly once. See :func:`write_updates`.

    The batch ID is committed together with the output, so a replayed batch is detected and skipped.
    """

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        with store.publish() as draft:
            if batch_id != draft.marks.get(name):
                write_batch(batch_df, draft)
                draft.marks[name] = batch_id

    return _start(stream_df.writeStream.foreachBatch(commit_batch), store, name, every)


def merge_partitions(
    draft: Draft,
    table: Table,
    partial_df: DataFrame,
    merge: Callable[[DataFrame], DataFrame],
) -> None:
    """Overwrite the partitions affected by ``partial_df``, applying ``merge`` to the union of old and new rows."""
    partial_df = table.conform(partial_df)
    draft.replace_partitions(
        table, merge(draft.read_partitions_of(table, partial_df).union(partial_df))
    )


def _start(
    writer: DataStreamWriter, store: Store, name: str, every: str | None
) -> StreamingQuery:
    triggered_writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    return triggered_writer.option(
        "checkpointLocation", f"{store.root.path}/_checkpoints/{name}"
    ).start()
