"""Pack fitting and forecasts against brute-force versions on random input."""

import datetime as dt

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from shelfwise.operators import forecast, packs


def brute_fit(need, ladder):
    """Walk the sorted ladder as a buyer would."""
    if not ladder or need <= 0:
        return need, "UND", 1.0
    ladder = sorted(ladder, key=lambda p: (p[0], p[1] is not None, p[1] or ""))
    for i, (size, name) in enumerate(ladder):
        if need <= size:
            return 1, name, size
        if i < len(ladder) - 1 and need < ladder[i + 1][0]:
            return int(np.rint(need / size)), name, size
    size, name = ladder[-1]
    return int(np.rint(need / size)), name, size


ladders = st.lists(
    st.tuples(st.sampled_from([1.0, 2.0, 6.0, 12.0, 12.0, 24.0, 48.0, 2.5]), st.sampled_from(["A", "B", "C", None])),
    min_size=0, max_size=6,
)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(ladder=ladders, needs=st.lists(st.integers(-2, 200), min_size=1, max_size=8, unique=True))
def test_fit_matches_brute_force(spark, ladder, needs):
    packaging = spark.createDataFrame(
        [("p", name, size) for size, name in ladder] or [("q", "X", 1.0)],
        "product_id STRING, name STRING, unit_conversion DOUBLE",
    )
    frame = spark.createDataFrame([("p", n) for n in needs], "product_id STRING, need BIGINT")
    got = {r.need: (r.pack_count, r.pack_name, r.pack_size) for r in packs.fit_packs(frame, packaging).collect()}
    for need in needs:
        count, name, size = brute_fit(need, ladder)
        assert got[need] == (count, name, size), (need, ladder)


def brute_forecasts(series, window):
    y = np.array(series, dtype=float)
    n = len(y)
    mean = y.mean()
    rolling = y[-window:].mean() if n >= window else None
    k = min(n, window)
    weighted = np.average(y[-k:], weights=np.arange(1, k + 1))
    if n == 1:
        trend = y[0]
    else:
        slope, intercept = np.polyfit(np.arange(n), y, 1)
        trend = intercept + slope * n
    clamp = lambda v: None if v is None else max(v, 0.0)
    return clamp(mean), clamp(rolling), clamp(weighted), clamp(trend)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    days=st.lists(st.integers(0, 40), min_size=1, max_size=20, unique=True),
    values=st.lists(st.integers(-5, 30), min_size=20, max_size=20),
    window=st.integers(1, 8),
)
def test_forecasts_match_brute_force(spark, days, values, window):
    start = dt.date(2025, 1, 1)
    rows = [("p", start + dt.timedelta(days=d), float(values[i]), 1.0) for i, d in enumerate(sorted(days))]
    sales = spark.createDataFrame(rows, "product_id STRING, sale_date DATE, quantity DOUBLE, total_amount DOUBLE")
    row = forecast.forecast_all_methods(sales, days=60, window=window).first()
    expected = brute_forecasts([r[2] for r in rows], window)
    got = (row.forecast_mean, row.forecast_rolling, row.forecast_weighted, row.forecast_trend)
    for e, g in zip(expected, got):
        if e is None:
            assert g is None
        else:
            assert abs(e - g) <= 1e-6 * max(1.0, abs(e))
