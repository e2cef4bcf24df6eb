"""Rating-event streams: restarts in the middle of a batch, late copies and backfills."""

from datetime import datetime, timedelta

import pytest

from shelfwise.streaming import rating_events

SCHEMA = "event_id long, user_id long, isbn string, rating int, rated_at timestamp, loaded_at timestamp, source string"
START = datetime(2025, 3, 1)


def event(number, day, rating=5, isbn=None):
    at = START + timedelta(days=day)
    return number, number % 7, isbn or f"book{number % 3}", rating, at, at, "web"


BATCHES = [[event(n, n) for n in range(40)],
           [event(3, 3), event(50, 50), event(50, 50)],  # a copy long after its original
           [event(60, -400), event(61, 61, 0), event(62, 62, 8, ' "book0" ')]]  # a backfill


@pytest.fixture
def rounds(spark, tmp_path):
    """Runs a stream over the batches; the commit of each is lost, as when the job dies after writing."""
    def run(start):
        for number, rows in enumerate(BATCHES):
            (spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(f"{tmp_path}/landing"))
            for _ in range(2):
                events = rating_events.rating_event_stream(spark, f"{tmp_path}/landing", spark.createDataFrame([], SCHEMA).schema)
                start(events).awaitTermination()
                commits = tmp_path / "checkpoint" / "commits"
                assert (commits / str(number)).exists() and not (commits / str(number + 1)).exists()
                if _ == 0:
                    (commits / str(number)).unlink()
                    (commits / f".{number}.crc").unlink(missing_ok=True)
    return run


def test_each_event_is_stored_once(spark, tmp_path, rounds):
    rounds(lambda events: rating_events.start_event_dedup(events, f"{tmp_path}/events", f"{tmp_path}/checkpoint"))
    found = [tuple(row) for row in rating_events.distinct_events(spark, f"{tmp_path}/events").collect()]
    assert sorted(found) == sorted({row for rows in BATCHES for row in rows})


@pytest.mark.parametrize("every", [2, 16])
def test_each_event_counts_once(spark, tmp_path, rounds, monkeypatch, every):
    monkeypatch.setattr(rating_events, "SUMMARY_EVERY", every)
    rounds(lambda events: rating_events.start_item_stats(events, f"{tmp_path}/events", f"{tmp_path}/stats", f"{tmp_path}/checkpoint"))
    ratings = {}
    for row in {row for rows in BATCHES for row in rows if row[3] > 0}:
        ratings.setdefault(row[2].strip(' "'), []).append(row[3])
    found = {row.isbn: (row.rating_count, row.avg_rating) for row in rating_events.current_item_stats(spark, f"{tmp_path}/stats").collect()}
    assert found == {isbn: (len(r), pytest.approx(sum(r) / len(r))) for isbn, r in ratings.items()}


@pytest.mark.parametrize("every", [2, 16])
def test_sessions_equal_those_of_all_events_at_once(spark, tmp_path, rounds, monkeypatch, every):
    monkeypatch.setattr(rating_events, "SUMMARY_EVERY", every)
    day = timedelta(days=1)
    at = lambda number, user, days, rating=5, loaded=0: (number, user, "b", rating, None if days is None else START + days * day, START + loaded * day, "web")
    # one day apart is one session; event 205 comes late and joins two, 206 extends one, 207 has no date
    late = [[at(200, 1, 0), at(201, 1, 1, 0), at(202, 1, 2.5), at(203, 1, 4.4), at(204, None, 0)], [at(201, 1, 1, 0), at(205, 1, 3.45, 0, 3)],
            [at(206, 1, -0.5, 7, 9), at(207, 1, None, 5, 9), at(208, 8, 3, 5, 9)]]
    monkeypatch.setattr("test_streams.BATCHES", late)
    rounds(lambda events: rating_events.start_reader_sessions(events, f"{tmp_path}/events", f"{tmp_path}/sessions", f"{tmp_path}/checkpoint"))
    found = sorted(map(tuple, rating_events.current_sessions(spark, f"{tmp_path}/sessions").collect()))
    assert found == [(1, START - 0.5 * day, START + day, 3, 2), (1, START + 2.5 * day, START + 4.4 * day, 3, 2), (8, START + 3 * day, START + 3 * day, 1, 1)]


def test_a_day_of_a_batch_is_stored_in_one_file(spark, tmp_path):
    spark.createDataFrame([event(n, n % 5) for n in range(400)], SCHEMA).write.parquet(f"{tmp_path}/landing")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # small parts stay apart, as those of many events do
    try:
        events = rating_events.rating_event_stream(spark, f"{tmp_path}/landing", spark.createDataFrame([], SCHEMA).schema)
        rating_events.start_event_dedup(events, f"{tmp_path}/events", f"{tmp_path}/checkpoint").awaitTermination()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert len(list((tmp_path / "events").rglob("*.parquet"))) == 5
    assert rating_events.distinct_events(spark, f"{tmp_path}/events").count() == 400
