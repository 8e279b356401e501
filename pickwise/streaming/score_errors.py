"""How far served scores were from what customers rated next.

Every streamed rating gets a score. The score waits in Spark's state store until
the customer rates the product again or the wait ends. Many pairs of customer and
product share one entry of the store, so that Python runs once for all of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

WAIT_DAYS = 7
DAY_MICROS = 86_400_000_000
LATENESS = "1 hour"
# Entries of the state store. The scores that wait in one are read and written as a whole.
GROUPS = 4096
_ROW = np.dtype([("user", "<i8"), ("item", "<i8"), ("seq", "<i8"), ("at", "<i8"), ("preference", "<f8"), ("prediction", "<f8")])


def _in_order(waiting: np.ndarray, new: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All ratings by pair and ``seq``, each once, and whether the next one is of the same pair.

    ``waiting`` has one rating per pair; new ones of the pair count if their ``seq`` is higher.
    """
    rows, is_new = np.concatenate([waiting, new]), np.repeat([False, True], [len(waiting), len(new)])
    order = np.lexsort((rows["at"], rows["seq"], is_new, rows["item"], rows["user"]))
    rows, is_new = rows[order], is_new[order]
    same = (rows["user"][1:] == rows["user"][:-1]) & (rows["item"][1:] == rows["item"][:-1])
    first = np.maximum.accumulate(np.where(np.r_[True, ~same], np.arange(len(rows)), 0))
    again = np.r_[False, same & (rows["seq"][1:] == rows["seq"][:-1])] | (is_new & ~is_new[first] & (rows["seq"] <= rows["seq"][first]))
    rows = rows[~again]
    return rows, np.r_[(rows["user"][1:] == rows["user"][:-1]) & (rows["item"][1:] == rows["item"][:-1]), False]


def next_rating_errors(scored: DataFrame, days: int = WAIT_DAYS, groups: int = GROUPS) -> DataFrame:
    """``scored_at`` and ``error`` (score minus the next rating) of each score of a stream, once known.

    ``scored`` streams ``user, item, seq, arrived_at, preference, prediction``. The next rating is
    the pair's one with the next higher ``seq``; a ``seq`` delivered again is ignored. ``error`` is
    null if none came within ``days`` days. A pair's ratings must arrive in order of ``seq``, though
    not sorted within a micro-batch, and at most an hour late. ``groups`` must stay the same for a
    checkpoint.
    """
    wait = days * DAY_MICROS

    def meet(key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        waiting = np.frombuffer(state.get[0], _ROW) if state.exists else np.zeros(0, _ROW)
        new = [np.zeros(0, _ROW)]
        for chunk in () if state.hasTimedOut else chunks:
            new.append(np.zeros(len(chunk), _ROW))
            for name in _ROW.names:
                new[-1][name] = chunk[name]
        rows, met = _in_order(waiting, np.concatenate(new))
        watermark = state.getCurrentWatermarkMs()
        over = ~met & ((rows["at"] + wait) // 1000 < watermark)
        left = rows[~met & ~over]
        if len(left):
            state.update((left.tobytes(),))
            state.setTimeoutTimestamp(max(int(left["at"].min() + wait) // 1000, watermark + 1))
        elif state.exists:
            state.remove()
        at, error = rows["at"], np.full(len(rows), np.nan)
        near = np.flatnonzero(met)
        near = near[at[near + 1] - at[near] <= wait]
        error[near] = rows["prediction"][near] - rows["preference"][near + 1]
        yield pd.DataFrame({"at": at[met | over], "error": error[met | over]})

    rows = scored.withWatermark("arrived_at", LATENESS).withColumn("at", F.unix_micros("arrived_at"))
    rows = rows.select(F.pmod(F.xxhash64("user", "item"), F.lit(groups)).alias("group"), "arrived_at", *_ROW.names)
    met = rows.groupBy("group").applyInPandasWithState(
        meet, "at long, error double", "waiting binary", "append", GroupStateTimeout.EventTimeTimeout
    )
    return met.select(F.timestamp_micros("at").alias("scored_at"), F.nanvl("error", F.lit(None).cast("double")).alias("error"))


def daily_sums(errors: DataFrame) -> DataFrame:
    """One row per day of scoring, in UTC: numbers of scores and sums of errors, which add up over micro-batches."""
    return errors.groupBy(F.window("scored_at", "1 day")["start"].alias("day")).agg(
        F.count("error").alias("met"), F.count_if(F.col("error").isNull()).alias("unmet"),
        F.sum("error").alias("total"), F.sum(F.col("error") * F.col("error")).alias("squares"),
    )


def daily_errors(sums: DataFrame) -> DataFrame:
    """Per day: scores that met a next rating, scores that met none in time, RMSE and mean error."""
    met = F.sum("met")
    return sums.groupBy("day").agg(
        met.alias("met"), F.sum("unmet").alias("unmet"),
        F.sqrt(F.sum("squares") / F.nullif(met, F.lit(0))).alias("rmse"),
        (F.sum("total") / F.nullif(met, F.lit(0))).alias("mean_error"),
    )
