"""Process micro-batches from multiple streams with a single handler that updates tables."""

from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import FIRST_COMPLETED, Future, ThreadPoolExecutor, wait
from queue import SimpleQueue
from typing import NamedTuple

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame

from gridtally.operators.sets import union_all
from gridtally.scratch import scratch_scope
from gridtally.sources.merges import Transform, upsert_into
from gridtally.sources.tables import Table, create_empty_df

Streams = Mapping[str, DataFrame]


class Batch(NamedTuple):
    """A micro-batch. Its ID, `number`, increases per `source` and is reused on replay."""

    rows: DataFrame
    source: str
    number: int


BatchHandler = Callable[[Sequence[Batch]], None]


class UnreadableStreamsError(Exception):
    """Raised when some streams failed, after all other streams have run to completion."""

    def __init__(self, errors: Mapping[str, BaseException]):
        super().__init__(
            "; ".join(
                f"{name} cannot be read: {error}" for name, error in errors.items()
            )
        )
        self.errors = dict(errors)


def union_batches(batches: Sequence[Batch]) -> DataFrame:
    return union_all(batch.rows for batch in batches)


def drain_streams(
    streams: Streams,
    target: Table,
    handler: BatchHandler,
    prepare: Transform = lambda df: df,
) -> None:
    """Process all data that has arrived on the named streams since the last call, then return.

    `prepare` is a stateless transform applied directly to the streams, so its filters and
    projections are pushed down to the scan. Incomplete batches are replayed, so `handler` must be
    idempotent.

    Each stream has its own checkpoint under the target path, so streams can be added, paused or
    removed, or can fail, independently. They run concurrently, and `handler` receives the next
    batch of every stream in one call, so only one merge is needed and tables have a single writer.
    """
    if not streams or not all(
        name.isidentifier() and name[0] != "_" for name in streams
    ):
        raise ValueError(
            "Give one or more streams, named by letters, digits and underscores."
        )
    barrier = _BatchBarrier(len(streams))

    def run_stream(name: str) -> None:
        try:
            writer = prepare(streams[name]).writeStream.trigger(availableNow=True)
            writer = writer.option(
                "checkpointLocation", f"{target.path}/checkpoints/{name}"
            )
            writer = writer.foreachBatch(
                lambda df, batch_id: barrier.offer(Batch(df, name, batch_id))
            )
            writer.start().awaitTermination()
        finally:
            barrier.leave()

    with ThreadPoolExecutor(len(streams)) as pool:
        make_inheritable = inheritable_thread_target(target.spark)
        futures = {
            name: pool.submit(make_inheritable(run_stream), name) for name in streams
        }
        barrier.serve(lambda batches: _apply_readable_batches(handler, batches))

    if not target.exists():
        # No stream has produced a batch yet, so process an empty one to create the tables.
        empty_df = create_empty_df(target.spark, union_all(streams.values()).schema)
        handler([Batch(prepare(empty_df), "no-stream", 0)])
    if errors := {
        name: future.exception()
        for name, future in futures.items()
        if future.exception()
    }:
        raise UnreadableStreamsError(errors)


def upsert_streams(
    streams: Streams,
    table: Table,
    keys: Sequence[str],
    prepare: Transform,
    merge: Transform,
    idempotent: bool = True,
) -> None:
    """Upsert streams into a table: `prepare` maps rows to changes, `merge` combines them by key.

    Set `idempotent=False` for merges that count or sum. Batch IDs are then committed together with
    the data, and replayed batches are skipped.
    """

    def is_new_batch(batch: Batch) -> bool:
        last_batch_id = table.progress(batch.source)
        if last_batch_id is not None and batch.number < last_batch_id:
            raise RuntimeError(
                f"{table.path} is ahead of its checkpoint; rows would count twice."
            )
        return batch.number != last_batch_id

    def process_batches(batches: Sequence[Batch]) -> None:
        table.recover()
        if idempotent:
            upsert_into(table, union_batches(batches), keys, merge)
        elif new_batches := list(filter(is_new_batch, batches)):
            progress = {batch.source: batch.number for batch in new_batches}
            upsert_into(
                table, union_batches(new_batches), keys, merge, progress=progress
            )

    drain_streams(streams, table, process_batches, prepare)


class _BatchBarrier:
    """Synchronizes stream threads. In each round, every stream submits a batch or deregisters."""

    def __init__(self, num_streams: int):
        self._running = num_streams
        self._events = SimpleQueue()
        self._closed = Future()

    def offer(self, batch: Batch) -> None:
        """Block until the batch is processed. Raise on failure so Spark does not commit it."""
        future = Future()
        self._events.put((batch, future))
        wait([future, self._closed], return_when=FIRST_COMPLETED)
        if error := future.result(timeout=0):
            raise RuntimeError(error)

    def leave(self) -> None:
        self._events.put(None)

    def serve(self, handler: Callable[[list[Batch]], Mapping[str, str]]) -> None:
        """Run rounds until no streams remain. `handler` returns an error per skipped source."""
        try:
            while pending := [
                event for _ in range(self._running) if (event := self._events.get())
            ]:
                self._running = len(pending)
                errors = handler([batch for batch, _ in pending])
                for batch, future in pending:
                    future.set_result(errors.get(batch.source))
        finally:
            self._closed.set_result(None)


def _apply_readable_batches(
    handler: BatchHandler, batches: list[Batch]
) -> dict[str, str]:
    """Process batches together, retrying without any unreadable ones. Return errors by source."""
    with scratch_scope(batches[0].rows.sparkSession):
        if not (original_error := _catch_read_error(lambda: handler(batches))):
            return {}
        scans = {
            batch.source: batch.rows.write.format("noop").mode("append")
            for batch in batches
        }
        errors = {
            name: str(error)
            for name, scan in scans.items()
            if (error := _catch_read_error(scan.save))
        }
        if not errors:
            raise original_error
        if readable_batches := [
            batch for batch in batches if batch.source not in errors
        ]:
            handler(readable_batches)
        return errors


def _catch_read_error(action: Callable[[], None]) -> Exception | None:
    """Run `action` and return any Spark file read error. Other exceptions propagate."""
    try:
        action()
    except Exception as error:
        if "FAILED_READ_FILE" not in str(error):
            raise
        return error
    return None
