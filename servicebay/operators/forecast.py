"""Next quarter's monthly warranty cost for each truck model and dealer region.

The service history shrinks to one amount for each model, region and month. Each model and region is then one small
series of months, fitted by itself: the level and trend of the last months, and a yearly pattern that is trusted only as
far as the years before bear it out. The same fit without the last quarter tells how far off a forecast was lately,
next to repeating the amounts of the year before.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from servicebay.functions.text import month_start
from servicebay.session import materialize

HORIZON = 3
YEAR = 12
# Months after which an observation counts half for the present level and trend.
HALF_LIFE = 6
# Share of the trend that is left from one month to the next.
DAMPING = 0.9
# Years without any yearly pattern that the observed ones have to outweigh.
SEASON_DOUBT = 10
FORECAST_SCHEMA = "model string, region string, month date, forecast double, recent_error double, last_year_error double"


def _tidy(name: str) -> Column:
    return F.upper(F.regexp_replace(name, r"[^\p{L}\p{N}]", ""))


def monthly_costs(service: DataFrame, vehicles: DataFrame, dealers: DataFrame) -> DataFrame:
    """``model, region, month, cost`` of warranty work, spelling variants of models and regions taken together.

    Repeated and re-sent records count once. Work without a known model, region or date is left out.
    """
    claims = service.filter((F.upper(F.trim("service_type")) == "WARRANTY") & F.col("service_date").isNotNull())
    claims = claims.groupBy("service_id", "chassis_number", "service_dealer_id", month_start(F.col("service_date")).alias("month")).agg(
        F.max("service_amount").alias("cost")
    )
    by_model = claims.join(vehicles.select("chassis_number", _tidy("model").alias("model")), "chassis_number")
    by_dealer = by_model.groupBy("model", "service_dealer_id", "month").agg(F.sum("cost").alias("cost"))
    regions = dealers.select(F.col("dealer_id").alias("service_dealer_id"), _tidy("region").alias("region"))
    known = by_dealer.join(regions, "service_dealer_id").filter("model is not null and region is not null")
    return known.groupBy("model", "region", "month").agg(F.coalesce(F.sum("cost").cast("double"), F.lit(0.0)).alias("cost"))


def predict(costs: np.ndarray, ahead: int = HORIZON) -> np.ndarray:
    """The ``ahead`` amounts that follow ``costs``, one for each month without gaps."""
    years = costs[len(costs) % YEAR:].reshape(-1, YEAR)
    years = years[years.any(axis=1)]
    season = ((years / years.mean(axis=1, keepdims=True)).sum(axis=0) + SEASON_DOUBT) / (len(years) + SEASON_DOUBT)
    back = np.arange(1.0 - len(costs), 1.0)
    weight = 0.5 ** (-back / HALF_LIFE)
    steady = costs / np.resize(season[::-1], len(costs))[::-1]
    middle, level = np.average(back, weights=weight), np.average(steady, weights=weight)
    spread = (weight * (back - middle) ** 2).sum()
    trend = (weight * (back - middle) * (steady - level)).sum() / spread if spread else 0.0
    further = np.cumsum(DAMPING ** np.arange(1, ahead + 1))
    return np.maximum(0.0, level + trend * (further - middle)) * np.resize(season, ahead)


def _forecast(end: pd.Timestamp):
    def fit(series: pd.DataFrame) -> pd.DataFrame:
        first = pd.Timestamp(series["month"].min())
        months = pd.period_range(first, end, freq="M")
        costs = series.set_index(pd.PeriodIndex(series["month"].astype("datetime64[ns]"), freq="M"))["cost"].reindex(months, fill_value=0.0).to_numpy()
        known, held = costs[:-HORIZON], costs[-HORIZON:]
        errors = [np.nan, np.nan]
        if len(known) >= YEAR:
            errors = [np.abs(p - held).mean() for p in (predict(known), known[-YEAR:][:HORIZON])]
        coming = pd.period_range(end + pd.offsets.MonthBegin(1), periods=HORIZON, freq="M").to_timestamp()
        return pd.DataFrame({
            "model": series["model"].iloc[0], "region": series["region"].iloc[0], "month": coming.date,
            "forecast": predict(costs).round(2), "recent_error": errors[0], "last_year_error": errors[1],
        })

    return fit


def forecast_costs(costs: DataFrame) -> DataFrame:
    """Three months of forecasts for each model and region: ``model, region, month, forecast, recent_error, last_year_error``.

    ``costs`` is what :func:`monthly_costs` returns. All series end in the last month that any has, and months without
    work count as zero. The errors are mean absolute ones over the last quarter, held out: that of the same model fitted
    without it, and that of repeating last year. They are NULL where less than a year comes before.
    """
    costs = materialize(costs)
    end = costs.agg(F.max("month")).first()[0]
    if end is None:
        return costs.sparkSession.createDataFrame([], FORECAST_SCHEMA)
    found = costs.groupBy("model", "region").applyInPandas(_forecast(pd.Timestamp(end)), FORECAST_SCHEMA)
    return found.withColumns({c: F.nanvl(c, F.lit(None).cast("double")) for c in ("recent_error", "last_year_error")})
