"""Predictions of a city's AQI: which rows there are, what they may depend on, and
whether they beat the last known value."""

import datetime as dt
import random

from smogline.operators import models, prediction
from smogline.plans import jobs
from tests.helpers import daily_series

AS_OF = "2026-11-20T09:00:00Z"


def predict(series):
    found = prediction.predict_city_aqi(models.city_daily(series), AS_OF).collect()
    return {(r.city, str(r.reading_date)): r for r in found}


def test_later_days_change_nothing(spark):
    r = random.Random(3)
    north, south = [[r.randint(40, 120) for _ in range(55)] for _ in range(2)]
    first = predict(daily_series(spark, north, "North").union(daily_series(spark, south, "South")))
    # Days 0 to 49 lie before today, 2026-11-20; from day 40 on, South has other values.
    second = predict(daily_series(spark, north, "North").union(daily_series(spark, south[:40] + [300] * 15, "South")))
    assert first.keys() == second.keys() and len(first) == 2 * (31 + 3)
    changed = {day for (city, day), x in first.items() if x.predicted_aqi != second[city, day].predicted_aqi}
    assert min(changed) == "2026-11-11"
    coming = [first["North", f"2026-11-{d}"] for d in (20, 21, 22)]
    assert [(x.kind, float(x.naive_aqi), x.actual_aqi) for x in coming] == [("forecast", north[49], None)] * 3
    assert (first["North", "2026-11-19"].kind, float(first["North", "2026-11-19"].actual_aqi), float(first["North", "2026-11-19"].naive_aqi)) == ("backtest", north[49], north[48])


def test_a_single_row_predicts_itself_and_gaps_are_bridged(spark):
    once = daily_series(spark, [80], "Once", dt.date(2026, 11, 1))
    late = daily_series(spark, [90], "Late", dt.date(2026, 11, 20))
    gap = daily_series(spark, [10], "Gap", dt.date(2026, 10, 1)).union(daily_series(spark, [30], "Gap", dt.date(2026, 11, 19)))
    found = predict(once.union(late).union(gap))
    assert sorted(found) == [("Gap", f"2026-11-{d}") for d in (19, 20, 21, 22)] + [("Once", f"2026-11-{d}") for d in (20, 21, 22)]
    assert {x.predicted_aqi for (city, _), x in found.items() if city == "Once"} == {80.0}
    assert float(found["Gap", "2026-11-19"].naive_aqi) == found["Gap", "2026-11-19"].predicted_aqi == 10
    assert predict(once.limit(0)) == {}


def test_predictions_beat_the_last_value(spark, sf_dir):
    past = [r for r in jobs.predict_city_aqi(spark, sf_dir).collect() if r.kind == "backtest"]
    error = sum(abs(r.predicted_aqi - float(r.actual_aqi)) for r in past)
    naive = sum(abs(float(r.naive_aqi) - float(r.actual_aqi)) for r in past)
    assert len(past) > 500 and error < 0.8 * naive
