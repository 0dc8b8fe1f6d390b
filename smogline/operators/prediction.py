"""Predicts a city's daily AQI from its own past.

The AQI of a day is the last one known, moved towards the means of the city's
last week and of its whole past.  How far is learned by least squares from all
cities, anew for each day, from the days before it.  Such a fit needs only sums
over the days, so all fits together take one pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BACKTEST_DAYS = 31
# Today is one day ahead of what is known.
DAYS_AHEAD = [1, 2, 3]
# Added to both sums of squares; keeps the weights near 0 until there are days to learn from.
RIDGE = 1.0


def _with_days_ahead(known: DataFrame, today: Column) -> DataFrame:
    """The rows of each city, and one without an AQI for each day to predict."""
    newest = F.lead("reading_date").over(Window.partitionBy("city").orderBy("reading_date")).isNull()
    own = F.struct("reading_date", "avg_aqi")
    coming = [F.struct(F.date_add(today, k - 1).alias("reading_date"), F.lit(None).cast("decimal(10,1)").alias("avg_aqi")) for k in DAYS_AHEAD]
    return known.select("city", newest.alias("newest"), own.alias("own")).select(
        "city", F.inline(F.when(F.col("newest"), F.array("own", *coming)).otherwise(F.array("own")))
    )


def _known_before(ahead: int) -> Column:
    """What was known of the city ``ahead`` days before a row's date."""
    city = Window.partitionBy("city").orderBy(F.unix_date("reading_date"))
    past, week = city.rangeBetween(Window.unboundedPreceding, -ahead), city.rangeBetween(-ahead - 6, -ahead)
    aqi = F.col("avg_aqi").cast("double")
    return F.struct(
        F.lit(ahead).alias("ahead"), F.last("avg_aqi").over(past).alias("naive_aqi"),
        F.avg(aqi).over(week).alias("week"), F.avg(aqi).over(past).alias("usual"),
    )


def predict_city_aqi(daily: DataFrame, as_of: str) -> DataFrame:
    """Predictions for today and the next two days, and for each row of the 31 days
    before as they would have been made then, beside the city's last known AQI.

    A city's first row has nothing to predict it from and is left out.  No
    prediction depends on its own day or a later one."""
    today = F.to_date(F.lit(as_of).cast("timestamp"))
    known = daily.where(F.col("reading_date") < today).select("city", "reading_date", "avg_aqi")
    rows = _with_days_ahead(known, today).select("*", F.array(*[_known_before(k) for k in DAYS_AHEAD]).alias("before"))
    last = F.col("naive_aqi").cast("double")
    rows = rows.select("city", "reading_date", "avg_aqi", F.inline("before")).where("naive_aqi is not null").select(
        "*", (F.coalesce("week", last) - last).alias("to_week"), (F.col("usual") - last).alias("to_usual"), (F.col("avg_aqi").cast("double") - last).alias("change"),
    )

    # One row a day from here on.
    products = {"ww": ("to_week", "to_week"), "wu": ("to_week", "to_usual"), "uu": ("to_usual", "to_usual"), "wc": ("to_week", "change"), "uc": ("to_usual", "change")}
    known_day = F.col("change").isNotNull()
    days = rows.groupBy("ahead", "reading_date").agg(*[F.sum(F.when(known_day, F.col(a) * F.col(b))).alias(n) for n, (a, b) in products.items()])
    earlier = Window.partitionBy("ahead").orderBy("reading_date").rowsBetween(Window.unboundedPreceding, -1)
    sums = days.select("ahead", "reading_date", *[F.coalesce(F.sum(n).over(earlier), F.lit(0.0)).alias(n) for n in products])
    ww, wu, uu, wc, uc = F.col("ww") + RIDGE, F.col("wu"), F.col("uu") + RIDGE, F.col("wc"), F.col("uc")
    weights = sums.select(
        "ahead", "reading_date", ((wc * uu - uc * wu) / (ww * uu - wu * wu)).alias("week_weight"), ((uc * ww - wc * wu) / (ww * uu - wu * wu)).alias("usual_weight")
    )

    coming = F.col("reading_date") >= today
    asked = rows.where(F.when(coming, F.col("ahead") == F.date_diff("reading_date", today) + 1).otherwise((F.col("ahead") == 1) & (F.col("reading_date") >= F.date_sub(today, BACKTEST_DAYS))))
    predicted = last + F.col("week_weight") * F.col("to_week") + F.col("usual_weight") * F.col("to_usual")
    return asked.join(weights, ["ahead", "reading_date"]).select(
        "city", "reading_date", F.when(coming, "forecast").otherwise("backtest").alias("kind"),
        F.round(F.greatest(F.lit(0.0), F.least(F.lit(500.0), predicted)), 4).alias("predicted_aqi"),
        F.col("naive_aqi").cast("decimal(10,1)").alias("naive_aqi"), F.col("avg_aqi").cast("decimal(10,1)").alias("actual_aqi"),
    )
