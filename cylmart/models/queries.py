"""Named queries that train and apply the models on the tables in `data_dir`.

The price model reads its monthly data from the work zone at `work`. Any missing months are published
there first.
"""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from cylmart.functions.dates import REPORTING_MONTH, Month
from cylmart.models.demand import build_demand_forecast, compute_forecast_rmse
from cylmart.models.features import (
    INDICATORS,
    build_indicator_index,
    one_hot_encode,
    build_price_features,
)
from cylmart.models.price import PriceModel, fit_and_predict, fit_price_model
from cylmart.models.replacement import predict_replacement_probabilities
from cylmart.models.scoring import score
from cylmart.operators.sampling import expand_copies
from cylmart.schemas import COMPLAINTS
from cylmart.sources.scratch import materialize, new_output_location
from cylmart.sources.store import Store, open_tables
from cylmart.warehouse.derived import open_warehouse, get_additive_sales

log = logging.getLogger(__name__)

# The replacement model is tested on the last three months.
REPLACEMENT_TEST_FROM = REPORTING_MONTH.plus(-2).first_day


def replacement_model(
    spark: SparkSession, data_dir: str, test_from: date = REPLACEMENT_TEST_FROM
) -> DataFrame:
    """Predict each complaint's cylinder replacement probability, so stock can be reserved for open complaints."""
    return predict_replacement_probabilities(
        open_tables(spark, data_dir)[COMPLAINTS], test_from
    )


def demand_forecast(
    spark: SparkSession, data_dir: str, month: Month = REPORTING_MONTH
) -> DataFrame:
    """Forecast daily demand per branch and product for `month` from earlier sales, and log the RMSE."""
    forecasts = materialize(
        build_demand_forecast(
            get_additive_sales(open_warehouse(spark, data_dir)), month
        )
    )
    rmse = compute_forecast_rmse(forecasts).first()
    log.info(
        "Demand in %s: the forecast is off by %s a day, the baseline by %s",
        month.period,
        *rmse
    )
    return forecasts
