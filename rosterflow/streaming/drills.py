"""Restart and crash simulations for verifying that a sink and its checkpoint recover."""

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from rosterflow.sources.topics import Topic
from rosterflow.streaming.consumer import Consumer, UserSink, WriteResult
from rosterflow.streaming.runtime import (
    MicroBatch,
    StreamConfig,
    run_one_batch,
    await_termination,
    run_with_retries,
)


@dataclass(frozen=True)
class _StartNumberSink:
    table: UserSink
    start: int

    def upsert(self, df: DataFrame, version: Column, batch_name: str) -> int | None:
        return self.table.upsert(
            df.withColumn("start", lit(self.start)), version, batch_name
        )


def simulate_restart(
    consumer: Consumer,
    topic: Topic,
    checkpoint: str,
    on_first_stop: Callable[[], object],
) -> None:
    """Run ``consumer`` three times: for one micro-batch, for the backlog, and with no new input.

    Each message gets a ``start`` column with the number of the run that read it.
    ``on_first_stop`` is called after the first run stops, and may add messages to the topic.
    """
    initial, *restarts = (
        replace(consumer, table=_StartNumberSink(consumer.table, n)) for n in (1, 2, 3)
    )
    run_one_batch(partial(initial.start, topic.stream()), checkpoint)
    on_first_stop()
    for restarted in restarts:
        await_termination(restarted.start(topic.stream(), StreamConfig(checkpoint)))


def simulate_crash_and_replay(
    consumer: Consumer, topic: Topic, checkpoint: str
) -> list[WriteResult]:
    """Run ``consumer`` and inject one failure between its first write and that batch's commit.

    This is the worst-case failure point, because the restart replays rows the sink already has.
    Returns the results of all writes; the second result is from the replay.
    """
    results = []

    def fail_once(batch: MicroBatch, result: WriteResult) -> None:
        results.append(result)
        if len(results) == 1:
            raise OSError(f"rehearsed failure before batch {batch.number} is committed")

    failing_consumer = replace(consumer, on_batch=fail_once)
    config = StreamConfig(checkpoint)
    run_with_retries(
        lambda: failing_consumer.start(topic.stream(), config),
        retries=1,
        pause_seconds=0,
    )
    return results
