"""Stopping a stream after a committed batch and resuming it from its checkpoint."""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame

from pickwise.streaming.runner import run_batches


def run_until(
    stream: DataFrame,
    handler: Callable[[DataFrame, int], None],
    checkpoint: str,
    stop_when: Callable[[], bool] | None = None,
    poll_seconds: float = 0.1,
) -> bool:
    """Run ``handler`` over the available input; stop early once ``stop_when()`` holds.

    The query processes what is available and ends by itself (returns True),
    or is stopped after the handler signalled the stop condition (returns
    False). A batch whose handler finished but whose commit was cut off is
    handed over again on restart, which idempotent handlers absorb.
    """
    query = run_batches(stream, handler, checkpoint, available_now=True)
    stopped = False
    while query.isActive:
        if stop_when is not None and stop_when():
            query.stop()
            stopped = True
            break
        time.sleep(poll_seconds)
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
    return not stopped


class BatchWatch:
    """Wraps a handler and remembers the largest source ``batch_id`` it committed."""

    def __init__(self, handler, column: str = "batch_id"):
        self.handler = handler
        self.column = column
        self.highest: int | None = None

    def __call__(self, batch: DataFrame, epoch: int) -> None:
        self.handler(batch, epoch)
        top = batch.agg({self.column: "max"}).first()[0]
        if top is not None:
            self.highest = top if self.highest is None else max(self.highest, top)

    def reached(self, batch_id: int) -> Callable[[], bool]:
        return lambda: self.highest is not None and self.highest >= batch_id
