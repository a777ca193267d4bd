"""Properties of the run-clock and billing-period helpers, against brute force."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from voltledger.functions.time import merged_ranges, minus_months, period_bounds, periods_between, previous_period

periods = st.tuples(st.integers(2000, 2100), st.integers(1, 12)).map(lambda ym: f"{ym[0]:04d}-{ym[1]:02d}")


@given(st.datetimes(min_value=dt.datetime(2001, 1, 1), max_value=dt.datetime(2099, 12, 31)), st.integers(0, 48))
@settings(max_examples=300)
def test_minus_months_clamps_to_month_end(ts, months):
    out = minus_months(ts, months)
    assert (ts.year * 12 + ts.month) - (out.year * 12 + out.month) == months
    assert out.time() == ts.time()
    assert out.day == ts.day or (out.day < ts.day and (out + dt.timedelta(days=1)).day == 1)


@given(st.text(max_size=9))
def test_only_exact_periods_are_valid(text):
    bounds = period_bounds(text)
    exact = len(text) == 7 and text[4] == "-" and text[:4].isascii() and text[:4].isdigit() and \
        text[5:].isascii() and text[5:].isdigit() and 1 <= int(text[5:]) <= 12
    assert (bounds is not None) == exact


@given(st.lists(periods, max_size=20))
def test_merged_ranges_cover_exactly_the_periods(ps):
    ranges = merged_ranges(ps)
    days = {d for p in ps for d in _days(*period_bounds(p))}
    covered = [d for r in ranges for d in _days(*r)]
    assert len(covered) == len(set(covered)) and set(covered) == days
    assert all(a[1] < b[0] for a, b in zip(ranges, ranges[1:]))


@given(periods, periods)
def test_periods_between_is_consecutive(a, b):
    first, last = min(a, b), max(a, b)
    out = periods_between(first, last)
    assert out[0] == first and out[-1] == last
    assert all(period_bounds(x)[1] == period_bounds(y)[0] for x, y in zip(out, out[1:]))


@given(st.datetimes(min_value=dt.datetime(2001, 1, 1), max_value=dt.datetime(2099, 12, 31)))
def test_previous_period_is_the_month_before(ts):
    start, end = period_bounds(previous_period(ts))
    assert end == ts.date().replace(day=1) and start < end


def _days(start, end):
    d = start
    while d < end:
        yield d
        d += dt.timedelta(days=1)
