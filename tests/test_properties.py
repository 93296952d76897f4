"""Properties of the weekly window counts against a brute-force count, on generated events."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from retentia.operators.metrics import window_counts

START = dt.date(2024, 1, 1)
END = dt.date(2024, 3, 1)

event = st.tuples(
    st.sampled_from(["a", "b", "0000000017"]),
    st.integers(min_value=-40, max_value=75),
    st.integers(min_value=0, max_value=86_399),
    st.integers(min_value=0, max_value=1),
    st.sampled_from(["count_x", "count_y"]),
)


def brute_force(rows, window, step):
    grid = []
    m = dt.datetime.combine(START, dt.time())
    while m.date() <= END:
        grid.append(m)
        m += dt.timedelta(days=step)
    out = Counter()
    for account, t, name in rows:
        for g in grid:
            if g - dt.timedelta(days=window) <= t < g:
                out[(account, g, name)] += 1
    return dict(out)


def as_rows(events):
    base = dt.datetime.combine(START, dt.time())
    return [
        (a, base + dt.timedelta(days=d, seconds=s, microseconds=micro * 500), n)
        for a, d, s, micro, n in events
    ]


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(event, max_size=40), st.sampled_from([(28, 7), (7, 7), (3, 7), (10, 3)]), st.integers(1, 6))
def test_window_counts_equal_brute_force(spark, events, shape, partitions):
    window, step = shape
    rows = as_rows(events)
    df = spark.createDataFrame(rows, "account_id string, event_time timestamp_ntz, metric_name string").repartition(partitions)
    got = {
        (r.account_id, r.metric_time, r.metric_name): r.metric_value
        for r in window_counts(df, START, END, window, step).collect()
    }
    assert got == {k: float(v) for k, v in brute_force(rows, window, step).items()}


def test_event_inside_the_grid_adds_four(spark):
    rows = [("a", dt.datetime(2024, 1, 10, 12), "count_x")]
    df = spark.createDataFrame(rows, "account_id string, event_time timestamp_ntz, metric_name string")
    assert sum(r.metric_value for r in window_counts(df, START, END).collect()) == 4


def test_events_are_counted_before_they_are_spread_over_dates(spark, capsys):
    df = spark.createDataFrame([], "account_id string, event_time timestamp_ntz, metric_name string")
    window_counts(df, START, END).explain()
    before_the_first_shuffle = capsys.readouterr().out.rsplit("Exchange", 1)[1]
    assert "partial_count" in before_the_first_shuffle and "Generate" not in before_the_first_shuffle
