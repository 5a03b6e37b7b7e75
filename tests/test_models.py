"""Tests for feature encoding and model accuracy on held-out data."""

from datetime import date

import numpy as np
import pandas as pd
import pytest

from cylmart.functions.dates import Month
from cylmart.models import duckdb_sql, queries
from cylmart.models.demand import build_demand_forecast, compute_forecast_rmse
from cylmart.models.features import build_indicator_index, one_hot_encode
from cylmart.models.price import PRODUCT_COLUMNS, fit_and_predict, fit_price_model
from cylmart.models.replacement import predict_replacement_probabilities
from cylmart.models.scoring import score
from cylmart.schemas import COMPLAINTS
from tests.builders import complaint, create_df
from tests.comparison import assert_matches_sql, assert_same_rows, collect_sorted_rows

ORDER_LINES_SCHEMA = (
    "orderid bigint, serialno string, price decimal(18,2), producttype string, productcategory string, "
    "customerid string"
)


def to_pandas(df) -> pd.DataFrame:
    return (
        df.toArrow()
        .to_pandas()
        .astype({"price": float})
        .fillna(dict.fromkeys(PRODUCT_COLUMNS, "none"))
    )


def r_squared(prices: pd.Series, predictions) -> float:
    return (
        1 - ((prices - predictions) ** 2).sum() / ((prices - prices.mean()) ** 2).sum()
    )


def baseline_r_squared(train_pdf: pd.DataFrame, test_pdf: pd.DataFrame) -> float:
    mean_prices = test_pdf.join(
        train_pdf.groupby(PRODUCT_COLUMNS).price.mean().rename("usual"),
        on=PRODUCT_COLUMNS,
    ).usual
    return r_squared(test_pdf.price, mean_prices.fillna(train_pdf.price.mean()))


def area_under_curve(labels: pd.Series, scores: pd.Series) -> float:
    num_positive = labels.sum()
    num_negative = (~labels).sum()
    return (scores.rank()[labels].sum() - num_positive * (num_positive + 1) / 2) / (
        num_positive * num_negative
    )


def test_new_data_is_encoded_with_existing_indicator_index(spark):
    initial_df = create_df(
        spark,
        ORDER_LINES_SCHEMA,
        [(1, "A1", "1", "Oxygen", "Medical", "9"), (2, "A1", "1", "Argon", None, "10")],
    )
    new_df = create_df(
        spark, ORDER_LINES_SCHEMA, [(3, "A1", "1", "Neon", "Medical", "9")]
    )
    assert collect_sorted_rows(
        one_hot_encode(new_df, build_indicator_index(initial_df))
    ) == [(3, "A1", "1.00", None, 2, 4, 5)]


def test_price_model_learns_discounts_and_predicts_near_mean_for_new_customer(spark):
    prices = {("Oxygen", 0): 100, ("Oxygen", 1): 80, (None, 0): 1000, (None, 1): 800}
    lines = [
        (
            order_id,
            "A1",
            str(prices[gas, order_id % 2]),
            gas,
            "Medical",
            str(order_id % 40),
        )
        for order_id in range(2000)
        for gas in ("Oxygen", None)
    ]
    cases = [
        ("Oxygen", "2"),
        ("Oxygen", "3"),
        (None, "2"),
        (None, "3"),
        ("Oxygen", "new"),
    ]
    test_df = create_df(
        spark,
        ORDER_LINES_SCHEMA,
        [
            (order_id, "A1", None, gas, "Medical", customer_id)
            for order_id, (gas, customer_id) in enumerate(cases)
        ],
    )
    predictions_df = fit_price_model(
        create_df(spark, ORDER_LINES_SCHEMA, lines)
    ).predict(test_df)
    *known_customer_prices, new_customer_price = (
        price
        for _, price in collect_sorted_rows(predictions_df, "orderid", "prediction")
    )
    assert known_customer_prices == pytest.approx(list(prices.values()), rel=0.03)
    assert 75 < new_customer_price < 125


def test_price_model_gives_outliers_full_weight_without_overfitting(spark):
    lines = [
        (n, "A1", "5000" if n % 5 == 0 else "100", "Oxygen", "Medical", str(n))
        for n in range(6000)
    ]
    predictions_df = fit_and_predict(create_df(spark, ORDER_LINES_SCHEMA, lines))
    metrics = score(predictions_df).first()
    assert metrics.r2 > metrics.baseliner2 - 0.005
    assert predictions_df.first().prediction == pytest.approx(1080, rel=0.05)


def test_price_model_distinguishes_customers_across_wide_price_range(spark):
    prices = ["200", "600", "1400", "3000"]
    lines_df = create_df(
        spark,
        ORDER_LINES_SCHEMA,
        [(1, "A1", price, "Oxygen", "Medical", price) for price in prices * 50],
    )
    predictions = dict(
        collect_sorted_rows(
            fit_price_model(lines_df).predict(lines_df), "customerid", "prediction"
        )
    )
    assert predictions == pytest.approx(
        {price: float(price) for price in prices}, rel=0.05
    )


def test_price_model_learns_customer_product_interactions(spark):
    contract_prices = np.random.default_rng(0).integers(100, 3000, (20, 2))
    lines = [
        (
            n,
            "A1",
            str(contract_prices[n % 20, n // 20 % 2]),
            f"Gas {n // 20 % 2}",
            None,
            str(n % 20),
        )
        for n in range(2000)
    ]
    assert (
        score(fit_and_predict(create_df(spark, ORDER_LINES_SCHEMA, lines))).first().r2
        > 0.95
    )


def test_price_model_learns_all_products_from_single_customer(spark):
    lines_df = create_df(
        spark,
        ORDER_LINES_SCHEMA,
        [
            (n, "A1", str(10 ** (n % 4)), f"Gas {n % 4}", "Medical", "7")
            for n in range(80)
        ],
    )
    for row in fit_price_model(lines_df).predict(lines_df).collect():
        assert row.prediction == pytest.approx(float(row.price), rel=0.02, abs=1)


@pytest.mark.parametrize("count", [0, 1, 2])
def test_price_model_predicts_unseen_products_with_minimal_training_data(spark, count):
    lines = [
        (1, "A1", "5", "Oxygen", "Medical", "7"),
        (2, "A1", "0", "Argon", "Industrial", "8"),
    ]
    model = fit_price_model(create_df(spark, ORDER_LINES_SCHEMA, lines[:count]))
    (row,) = model.predict(
        create_df(spark, ORDER_LINES_SCHEMA, [(3, "A1", "5", "Neon", None, "9")])
    ).collect()
    assert row.isnewcustomer
    assert 0 <= row.prediction <= 5


class TestScore:
    COLUMNS = "producttype string, productcategory string, split string, copies int, price decimal(18,2)"

    def score(self, spark, *rows: tuple) -> tuple:
        return tuple(
            score(
                create_df(spark, self.COLUMNS, rows).selectExpr(
                    "*", "10D AS prediction"
                )
            ).first()
        )

    def test_weights_by_copies_and_baseline_uses_global_mean_for_unseen_product(
        self, spark
    ):
        train_rows = [("a", None, "train", 3, "8"), ("b", None, "train", 1, "16")]
        test_rows = [("a", None, "test", 2, "7"), ("c", None, "test", 1, "13")]
        assert self.score(spark, *train_rows, *test_rows) == pytest.approx(
            (7, 4, 3, 3, 1 - 27 / 24, 1 - 11 / 24)
        )

    def test_undefined_metrics_are_null(self, spark):
        assert self.score(spark) == (0, 0, 0, None, None, None)
        assert self.score(spark, ("a", "b", "test", 2, "7")) == (2, 0, 2, 3, None, None)


def test_replacement_model_auc_is_comparable_to_worst_fault_baseline(spark, sample_dir):
    complaints_pdf = pd.read_parquet(f"{sample_dir}/{COMPLAINTS.name}.parquet").dropna(
        subset="chiefcomplaints"
    )
    scored_pdf = (
        queries.replacement_model(spark, sample_dir)
        .drop("isreplaced")
        .toPandas()
        .merge(complaints_pdf, validate="1:1")
    )
    assert len(scored_pdf) == len(complaints_pdf)
    train_pdf, test_pdf = (
        scored_pdf[scored_pdf.split == split].astype({"isreplaced": bool})
        for split in ("train", "test")
    )
    replacement_rates = (
        train_pdf.explode("chiefcomplaints")
        .groupby("chiefcomplaints")
        .isreplaced.mean()
    )
    baseline_scores = test_pdf.chiefcomplaints.map(
        lambda tags: replacement_rates.reindex(tags).max()
    ).fillna(train_pdf.isreplaced.mean())
    assert (
        area_under_curve(test_pdf.isreplaced, test_pdf.probability)
        > area_under_curve(test_pdf.isreplaced, baseline_scores) - 0.05
    )


def test_replacement_model_trains_only_on_resolved_complaints_before_test_period(spark):
    train_rows = [
        complaint("A1", complaint_id, None, ["Leak"], True)
        for complaint_id in range(20)
    ]
    train_rows += [
        complaint("B2", complaint_id, "2024-05-31", ["Odor"], False)
        for complaint_id in range(20)
    ]
    conflicting_test_rows = [
        complaint("C3", complaint_id, "2024-06-01", ["Leak"], False)
        for complaint_id in range(200)
    ]
    open_rows = [
        complaint("D4", complaint_id, tags=tags)
        for complaint_id, tags in enumerate([["Odor"], [], ["New", None], None])
    ]
    probabilities_df = predict_replacement_probabilities(
        create_df(spark, COMPLAINTS, train_rows + conflicting_test_rows + open_rows),
        date(2024, 6, 1),
    )
    predictions = {
        (row.serialno, row.complaintid): (row.split, row.probability)
        for row in probabilities_df.collect()
    }
    assert predictions["A1", 0] == ("train", pytest.approx(1, abs=0.2))
    assert predictions["C3", 0] == ("test", pytest.approx(1, abs=0.2))
    assert predictions["D4", 0] == ("open", pytest.approx(0, abs=0.2))
    assert (
        predictions["D4", 1]
        == predictions["D4", 2]
        == ("open", pytest.approx(0.5, abs=0.2))
    )
    assert ("D4", 3) not in predictions


def test_replacement_probability_is_half_without_resolved_complaints(spark):
    probabilities_df = predict_replacement_probabilities(
        create_df(spark, COMPLAINTS, [complaint("A1", 1)]), date(2024, 6, 1)
    )
    assert probabilities_df.first().probability == pytest.approx(0.5)


def test_demand_baseline_matches_reference_sql_and_forecast_has_lower_rmse(
    spark, data_dir
):
    forecast_df = queries.demand_forecast(spark, data_dir)
    assert_matches_sql(
        forecast_df.drop("forecast"), duckdb_sql.DEMAND_AND_BASELINE, data_dir
    )
    assert (
        forecast_df.where("forecast BETWEEN 0 AND 1e9").count() == forecast_df.count()
    )
    rmse = compute_forecast_rmse(forecast_df).first()
    assert rmse.forecast < rmse.baseline


def test_forecast_captures_weekly_seasonality_and_level_shift_without_data_leakage(
    spark,
):
    def get_quantity_sold(day: date) -> int:
        return 0 if day.weekday() == 6 else 40 if day >= date(2024, 4, 1) else 10

    schema = "dateid string, branchid bigint, productid bigint, quantity bigint"
    days = [day.date() for day in pd.date_range("2023-09-01", "2024-08-31")]
    sales = [(f"{day:%Y%m%d}", 1, None, get_quantity_sold(day)) for day in days]
    forecast_df = build_demand_forecast(create_df(spark, schema, sales), Month(2024, 8))
    assert all(
        row.forecast == pytest.approx(row.quantity, rel=0.03)
        for row in forecast_df.collect()
    )
    perturbed_sales_df = create_df(
        spark, schema, [*sales, ("20240801", 1, None, 999), ("20240901", 2, 2, 999)]
    )
    assert_same_rows(
        build_demand_forecast(perturbed_sales_df, Month(2024, 8)).drop("quantity"),
        forecast_df.drop("quantity"),
    )
    assert build_demand_forecast(create_df(spark, schema, []), Month(2024, 8)).isEmpty()
