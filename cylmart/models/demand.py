"""Daily demand forecasts per branch and product, using exponential smoothing with weekly seasonality.

A series' level is its exponentially weighted mean daily demand. The half-life is selected by backtesting: each
candidate forecasts the last weeks of history from the preceding days, and the lowest error across all series is chosen.
Weekly seasonality is pooled across all series, since most are too sparse to estimate their own.

Sales are first aggregated per series and day, so all later steps are bounded by branches, products and calendar days.
"""

from datetime import date

from pyspark.sql import DataFrame

from cylmart.functions.dates import Month, to_date_id, date_literal
from cylmart.operators.grouping import aggregate_by
from cylmart.sources.scratch import materialize

# Candidate half-lives in days. Ties go to the first one listed.
HALF_LIVES = (28, 14, 56, 112, 224)
BACKTEST_DAYS = 28
SEASONALITY_DAYS = 182
BASELINE_DAYS = 56


def _aggregate_daily_demand(sales: DataFrame, first_day: date) -> DataFrame:
    """Aggregate sales to (series, age, demand), where the day before `first_day` has age 1."""
    daily = aggregate_by(
        sales, ["branchid", "productid", "dateid"], demand="sum(quantity)"
    )
    date_sql = (
        "make_date(int(dateid) DIV 10000, int(dateid) DIV 100 % 100, int(dateid) % 100)"
    )
    return daily.selectExpr(
        "struct(branchid, productid) AS series",
        f"datediff({date_literal(first_day)}, {date_sql}) AS age",
        "demand",
    )


def _weighted_mean_demand_sql(
    half_life: int, history_days: int, holdout_days: int = 0
) -> str:
    """Build SQL for the exponentially weighted mean daily demand before the holdout. Missing days count as zero."""
    decay = 0.5 ** (1 / half_life)
    total_weight = (1 - decay ** max(history_days - holdout_days, 1)) / (1 - decay)
    return f"sum(if(age > {holdout_days}, demand * pow({decay}D, age - {holdout_days + 1}), 0)) / {total_weight}D"


def _recent_mean_sql(days: int) -> str:
    return f"sum(if(age <= {days}, demand, 0)) / {days}"


def fit_half_life(history: DataFrame, history_days: int) -> int:
    if history_days <= BACKTEST_DAYS:
        return HALF_LIVES[0]
    residuals = {
        f"miss{half_life}": f"{_weighted_mean_demand_sql(half_life, history_days, BACKTEST_DAYS)} - {_recent_mean_sql(BACKTEST_DAYS)}"
        for half_life in HALF_LIVES
    }
    errors = (
        aggregate_by(history, ["series"], **residuals)
        .selectExpr(*(f"sum(pow({name}, 2))" for name in residuals))
        .first()
    )
    return HALF_LIVES[errors.index(min(errors))]


def _weekday_factor_sql(demand_by_age: dict[int, int], days: int) -> str:
    """Build SQL for the seasonal factor at `age`: its weekday's demand relative to the mean, over recent full weeks."""
    weekday_totals = [
        sum(demand_by_age.get(age, 0) for age in range(weekday or 7, days + 1, 7))
        for weekday in range(7)
    ]
    factors = (
        7 * demand / sum(weekday_totals) if any(weekday_totals) else 1
        for demand in weekday_totals
    )
    return f"array({', '.join(f'{factor}D' for factor in factors)})[pmod(age, 7)]"


def build_demand_forecast(sales: DataFrame, month: Month) -> DataFrame:
    """Return the actual quantity, baseline and forecast per day of `month` for each series with earlier sales.

    The baseline is the trailing eight-week mean, adjusted by weekday. Both predictions use only data before `month`.
    """
    daily = materialize(_aggregate_daily_demand(sales, month.first_day))
    history = daily.filter("age > 0")
    demand_by_age = dict(aggregate_by(history, ["age"], demand="sum(demand)").collect())
    history_days = max(demand_by_age, default=0)
    level_sql = _weighted_mean_demand_sql(
        fit_half_life(history, history_days), history_days
    )
    levels = aggregate_by(
        history, ["series"], recent=_recent_mean_sql(BASELINE_DAYS), level=level_sql
    )
    forecast_days = levels.selectExpr(
        "*", f"explode(sequence({1 - month.last_day.day}, 0)) AS age"
    )
    return forecast_days.join(
        daily.filter("age <= 0"), ["series", "age"], "left"
    ).selectExpr(
        "series.*",
        f"{to_date_id(f'date_sub({date_literal(month.first_day)}, age)')} AS dateid",
        "coalesce(demand, 0) AS quantity",
        f"recent * {_weekday_factor_sql(demand_by_age, BASELINE_DAYS)} AS baseline",
        f"level * {_weekday_factor_sql(demand_by_age, SEASONALITY_DAYS)} AS forecast",
    )


def compute_forecast_rmse(forecasts: DataFrame) -> DataFrame:
    """Return one row with the RMSE of `forecast` and `baseline`. Both are null if there are no forecasts."""
    rmse_exprs = (
        f"sqrt(avg(pow({name} - quantity, 2))) AS {name}"
        for name in ("forecast", "baseline")
    )
    return forecasts.selectExpr(*rmse_exprs)
