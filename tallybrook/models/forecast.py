"""Forecast each location's new cases for the coming week.

Counts are log-transformed so that one model fits both small and large locations. A location's
level is the median of its latest week, which is robust to spikes and corrections. A single
linear regression, trained on all earlier weeks of all locations, predicts each following day's
deviation from that level using the weekday and recent growth.
"""

from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallybrook.functions.arrays import median
from tallybrook.functions.integers import parse_int
from tallybrook.functions.times import floor_div
from tallybrook.operators.cases import clean_reports
from tallybrook.session import materialize

WEEK = 7
BASELINE_DAYS = 30
TRENDS = ("momentum", "growth", "earlier_growth", "elevation")
# Observed and predicted changes are clipped to this magnitude on the log scale.
MAX_CHANGE = 1.5
# Larger locations contribute more error, so sample weights grow with daily count up to this cap.
MAX_WEIGHT = 300.0


def forecast_week(reports: DataFrame, as_of: date) -> DataFrame:
    """Return ``(location_key, forecast_date, baseline, forecast)`` for the 7 days after ``as_of``.

    Covers every location that reported in the last 30 days; ``baseline`` is its mean over that
    period. Reports dated after ``as_of`` are ignored.
    """
    weekly = materialize(_with_trends(_aggregate_by_week(reports, as_of)))
    latest = F.max(
        F.when(F.col("level").isNotNull(), F.struct("week", "level", *TRENDS))
    )
    forecast_inputs = (
        weekly.groupBy("location_key")
        .agg(
            F.try_divide(F.sum("total"), F.sum("n")).alias("baseline"),
            latest.alias("latest"),
        )
        .filter(F.col("baseline").isNotNull())
        .select("location_key", "baseline", "latest.*")
        .fillna(0)
        .withColumn("ahead", F.explode(F.sequence(F.lit(1), F.lit(WEEK))))
    )
    predictions = _predict_change(_build_training_examples(weekly), forecast_inputs)
    forecast = F.greatest(
        F.expm1(F.col("level") + _clip_change(F.col("prediction"))), F.lit(0.0)
    )
    return predictions.select(
        "location_key",
        F.date_add(F.lit(as_of), "ahead").alias("forecast_date"),
        "baseline",
        forecast.alias("forecast"),
    )


def held_out_errors(forecasts: DataFrame, reports: DataFrame) -> DataFrame:
    """Return one row with the forecast and baseline mean absolute errors on held-out reports."""
    actuals = clean_reports(reports).select(
        "location_key", F.col("report_date").alias("forecast_date"), "confirmed"
    )
    return actuals.join(forecasts, ["location_key", "forecast_date"]).agg(
        F.count("*").alias("n_reports"),
        F.avg(F.abs(F.col("confirmed") - F.col("forecast"))).alias("forecast_error"),
        F.avg(F.abs(F.col("confirmed") - F.col("baseline"))).alias("baseline_error"),
    )


def _aggregate_by_week(reports: DataFrame, as_of: date) -> DataFrame:
    """Aggregate reports to one row per location and week, where week 0 ends on ``as_of``.

    ``days`` holds the seven daily log counts, null for days without a valid count. ``n`` and
    ``total`` are the week's report count and case total within the baseline period.
    """
    count, age = F.col("count"), F.col("age")
    day_exprs = ", ".join(
        f"avg(IF(age % {WEEK} = {lag}, log_count, NULL))" for lag in range(WEEK)
    )
    return (
        reports.filter(F.col("report_date") <= as_of)
        .withColumn("age", F.datediff(F.lit(as_of), "report_date"))
        .withColumn("count", parse_int(F.col("new_confirmed")))
        .withColumn("log_count", F.when(count >= 0, F.log1p(count)))
        .groupBy("location_key", (-floor_div(age, WEEK)).alias("week"))
        .agg(
            F.expr(f"reverse(array({day_exprs}))").alias("days"),
            F.count_if(age < BASELINE_DAYS).alias("n"),
            F.zeroifnull(F.sum(F.when(age < BASELINE_DAYS, count))).alias("total"),
        )
    )


def _with_trends(weekly: DataFrame) -> DataFrame:
    """Add trend features as of each week's end, and the next week's log counts as ``followed``."""
    window = Window.partitionBy("location_key").orderBy("week")

    def lag_weeks(column: str, offset: int) -> Column:
        is_contiguous = F.lag("week", offset).over(window) == F.col("week") - offset
        return F.when(is_contiguous, F.lag(column, offset).over(window))

    level = F.col("level")
    return weekly.withColumn("level", median("days")).select(
        "location_key",
        "week",
        "n",
        "total",
        "level",
        _clip_change(median(F.slice("days", -3, 3)) - level).alias("momentum"),
        _clip_change(level - lag_weeks("level", 1)).alias("growth"),
        _clip_change(lag_weeks("level", 1) - lag_weeks("level", 2)).alias(
            "earlier_growth"
        ),
        _clip_change(level - F.avg("level").over(window)).alias("elevation"),
        lag_weeks("days", -1).alias("followed"),
    )


def _build_training_examples(weekly: DataFrame) -> DataFrame:
    """Build one example per historical day, with features as of the end of the previous week."""
    daily = weekly.select(
        "level", *TRENDS, F.posexplode("followed").alias("index", "log_count")
    )
    return daily.dropna(subset=["level", "log_count"]).select(
        *TRENDS,
        (F.col("index") + 1).alias("ahead"),
        _clip_change(F.col("log_count") - F.col("level")).alias("label"),
        F.least(F.exp("level"), F.lit(MAX_WEIGHT)).alias("weight"),
    )


def _predict_change(examples: DataFrame, forecast_inputs: DataFrame) -> DataFrame:
    horizon = F.col("ahead")
    # All weeks end on the same weekday, so the forecast horizon also identifies the weekday.
    weekdays = [(horizon == day).cast("double") for day in range(2, WEEK + 1)]
    trends = [F.col(name) for name in TRENDS]
    features = array_to_vector(
        F.array(*weekdays, *trends, *(trend * horizon for trend in trends))
    )
    train_df = examples.withColumn("features", features)
    if examples.isEmpty():
        return forecast_inputs.withColumn("prediction", F.lit(0.0))
    model = LinearRegression(weightCol="weight", regParam=1e-3, solver="normal").fit(
        train_df
    )
    return model.transform(forecast_inputs.withColumn("features", features))


def _clip_change(change: Column) -> Column:
    return F.least(
        F.greatest(F.zeroifnull(change), F.lit(-MAX_CHANGE)), F.lit(MAX_CHANGE)
    )
