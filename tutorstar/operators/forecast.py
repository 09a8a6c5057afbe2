"""Monthly forecasts of several series, with the error they would have made over the past year.

A forecast is either last year's month times the recent growth over last year, or the recent level. What
is recent fades exponentially, at one of several speeds. Each month takes the way that did best in all
months before it, so errors of past months are those of real forecasts.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

YEAR, AHEAD = 12, 3
#: What a month weighs against the one after it.
_FADING = (0.3, 0.5, 0.7, 0.85)


def _predictions(past: np.ndarray, steps: int) -> np.ndarray:
    """Forecasts of the `steps` months after `past`, one column for each way to forecast."""
    out = np.zeros((steps, 2 * len(_FADING)))
    if not len(past):
        return out
    last_year = np.concatenate([np.zeros(YEAR), past])[-YEAR:][:steps]
    for i, fading in enumerate(_FADING):
        weights = fading ** np.arange(len(past))[::-1]
        level = weights @ past / weights.sum()
        before = weights[YEAR:] @ past[:-YEAR] if len(past) > YEAR else 0.0
        out[:, 2 * i] = level
        out[:, 2 * i + 1] = last_year * (weights[YEAR:] @ past[YEAR:] / before) if before > 0 else level
    return out


def forecast_series(series: np.ndarray) -> tuple[np.ndarray, float, float]:
    """Expected values of the next months, and the mean errors over the past year of such forecasts and of last year's months."""
    errors, made = np.zeros(2 * len(_FADING)), np.zeros(len(series))
    for month in range(len(series)):
        options = _predictions(series[:month], 1)[0]
        made[month] = options[errors.argmin()]
        errors += np.abs(options - series[month])
    padded = np.concatenate([np.zeros(2 * YEAR), series])  # Months before the first one count 0.
    tested, year_before = padded[-YEAR:], padded[-2 * YEAR:-YEAR]
    made = np.concatenate([np.zeros(YEAR), made])[-YEAR:]
    model, naive = np.abs(tested - made).mean(), np.abs(tested - year_before).mean()
    expected = _predictions(series, AHEAD)[:, errors.argmin()] if model < naive else tested[:AHEAD]
    return expected, float(model), float(naive)


def _month_number(day: Column) -> Column:
    return F.year(day) * 12 + F.month(day) - 1


def forecast_months(rows: DataFrame, key: str, day: str) -> DataFrame:
    """(key, eomonth, forecast, model_error, naive_error, model_better): expected rows of each `key` in the three months after the last one.

    All keys share the first and the last month with rows; a month without any counts 0. Where forecasts would
    not have beaten last year's months over the past year, those are the forecast."""
    counts = rows.groupBy(key, _month_number(F.col(day)).alias("month")).count()
    ends = counts.agg(F.min("month").alias("first"), F.max("month").alias("last"))
    # One row for each month of a key, so groups are small however many rows there are.
    spanned = counts.withColumn("first", ends.select("first").scalar()).withColumn("last", ends.select("last").scalar())

    def one(group: pd.DataFrame) -> pd.DataFrame:
        first, last = int(group["first"].iloc[0]), int(group["last"].iloc[0])
        series = np.zeros(last - first + 1)
        series[group["month"].to_numpy() - first] = group["count"]
        expected, model, naive = forecast_series(series)
        return pd.DataFrame({key: group[key].iloc[0], "month": np.arange(last + 1, last + 1 + AHEAD), "forecast": expected,
                             "model_error": model, "naive_error": naive})

    kind = rows.schema[key].dataType.simpleString()
    found = spanned.groupBy(key).applyInPandas(one, f"{key} {kind}, month int, forecast double, model_error double, naive_error double")
    eomonth = F.last_day(F.make_date(F.floor(F.col("month") / 12).cast("int"), F.col("month") % 12 + 1, F.lit(1)))
    return found.select(key, eomonth.alias("eomonth"), "forecast", "model_error", "naive_error",
                        (F.col("model_error") < F.col("naive_error")).alias("model_better"))
