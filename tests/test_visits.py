"""Visits from a stream of events: late events, repeated rows, and runs that stop midway."""

import datetime as dt

import pytest
from oracle import assert_same_rows

from retailfold.sources import tables
from retailfold.sources.schemas import EVENTS
from retailfold.streaming import visits

START = dt.datetime(2024, 1, 1)


def event(i, minute, user=1, kind="view", value=1.0):
    return (i, None if minute is None else START + dt.timedelta(minutes=minute), user, kind, value, None)


def arrive(spark, folder, name, rows):
    spark.createDataFrame(rows, EVENTS).coalesce(1).write.parquet(str(folder / f"events-{name}.parquet"))


def found(spark, folder, **options):
    rows = visits.stream_visits(spark, str(folder), str(folder / "state"), **options).collect()
    return sorted((r.user_id, (r.started_at - START).seconds / 60, (r.ended_at - START).seconds / 60, r.events, r.purchases, r.purchase_value) for r in rows)


def test_late_events_extend_and_join_visits(spark, tmp_path):
    arrive(spark, tmp_path, "a", [event(1, 100), event(2, 160, kind="purchase", value=5.0), event(2, 160, kind="purchase", value=5.0), event(3, None), event(4, 1, user=None)])
    assert found(spark, tmp_path) == [(1, 100, 100, 1, 0, None), (1, 160, 160, 1, 1, 5.0)]
    assert len(found(spark, tmp_path)) == 2  # nothing new
    # the event halfway joins both visits; the copy of an old row counts once, another row with its id is an event
    arrive(spark, tmp_path, "b", [event(5, 130), event(1, 100), event(1, 101), event(6, 200, kind="purchase", value=None), event(7, 169.5, user=2, kind="Purchase")])
    assert found(spark, tmp_path) == [(1, 100, 160, 4, 1, 5.0), (1, 200, 200, 1, 1, None), (2, 169.5, 169.5, 1, 0, None)]


def test_a_stopped_run_loses_and_repeats_nothing(spark, sf0001, tmp_path, monkeypatch):
    events = tables.read_table(spark, sf0001, "events")
    for i, part in enumerate(events.randomSplit([1.0] * 4, seed=2)):
        part.union(events.where(f"event_id % 50 = {i}")).write.parquet(str(tmp_path / f"events-{i}.parquet"))
    real, calls = visits._sums, []

    def failing(*args):
        calls.append(args)
        if len(calls) == 3:
            raise RuntimeError("stopped between the two tables of a batch")
        return real(*args)

    monkeypatch.setattr(visits, "_sums", failing)
    with pytest.raises(Exception, match="stopped between"):
        visits.stream_visits(spark, str(tmp_path), str(tmp_path / "state"), max_files_per_trigger=1)
    result = visits.stream_visits(spark, str(tmp_path), str(tmp_path / "state"), max_files_per_trigger=1)
    assert_same_rows(result, visits.STREAM_VISITS_SQL, sf0001)
