"""Scores that wait for a customer's next rating, over made-up ratings."""

import datetime as dt

import pytest

from pickwise.streaming import runner
from pickwise.streaming.score_errors import daily_errors, daily_sums, next_rating_errors

START = dt.datetime(2026, 7, 1)
SCHEMA = "user int, item int, seq long, arrived_at timestamp, preference float, prediction float"


def rating(seq, day, preference, prediction=0.5, user=1, item=1):
    return (user, item, seq, START + dt.timedelta(days=day), float(preference), prediction)


def run(spark, scratch, batches):
    """The errors of each micro-batch of a stream that starts anew from its checkpoint after every one."""
    seen = []
    for rows in batches:
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        stream = next_rating_errors(spark.readStream.schema(SCHEMA).parquet(f"{scratch}/in"))
        found = []
        runner.run_to_end(stream, lambda batch, epoch: found.extend(batch.collect()), f"{scratch}/c")
        seen.append({((r["scored_at"] - START).days, r["error"]) for r in found})
    return seen


def test_scores_meet_the_next_rating_across_restarts(spark, scratch):
    seen = run(spark, scratch, [
        [rating(1, 0, 3), rating(3, 2, 1, 0.25), rating(2, 1, 2), rating(2, 1, 2)],  # unsorted, one delivered twice
        [rating(3, 2, 1, 0.25), rating(4, 3, 5)],  # delivered again in a later micro-batch
    ])
    assert seen == [{(0, 0.5 - 2), (1, 0.5 - 1)}, {(2, 0.25 - 5)}]


def test_scores_without_a_rating_within_seven_days_are_unmet(spark, scratch):
    seen = run(spark, scratch, [
        [rating(1, 0, 3), rating(2, 0, 3, user=2)],
        [rating(3, 7, 4), rating(4, 9, 1, user=3)],  # user 1 just in time; user 2 never again
        [rating(5, 20, 1, user=3)],  # eleven days after the one before
    ])
    assert seen == [set(), {(0, 0.5 - 4), (0, None)}, {(7, None), (9, None)}]


def test_python_runs_for_groups_of_pairs(spark, scratch):
    """Many pairs in few groups give what each pair alone would."""
    rows = [rating(2 * i + turn, turn, i % 5, i / 8, user=i, item=i % 7) for i in range(600) for turn in (0, 1)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{scratch}/in")
    stream, found = next_rating_errors(spark.readStream.schema(SCHEMA).parquet(f"{scratch}/in"), groups=3), []

    def handle(batch, epoch):
        found.extend((r["scored_at"], r["error"]) for r in batch.collect())

    query = runner.run_batches(stream, handle, f"{scratch}/c", available_now=True)
    query.awaitTermination()
    assert sorted(found) == sorted((START, i / 8 - i % 5) for i in range(600))
    assert max(p.stateOperators[0].numRowsTotal for p in query.recentProgress) <= 3


def test_days_add_up(spark):
    errors = spark.createDataFrame([(START, 3.0), (START, -4.0), (START, None), (START + dt.timedelta(1), None)], "scored_at timestamp, error double")
    sums = daily_sums(errors.limit(2)).unionByName(daily_sums(errors.where("error IS NULL")))
    rows = {r["day"].day: r[1:] for r in daily_errors(sums).collect()}
    assert rows[1] == (2, 1, pytest.approx(12.5**0.5), -0.5)
    assert rows[2] == (0, 1, None, None)
