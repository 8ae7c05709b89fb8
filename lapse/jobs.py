"""Runnable jobs: each takes a session and the folder holding the nine tables.

Every job reads the tables with their declared schemas and returns a DataFrame. Jobs
that store results (layouts, loads, models, predictions) write under a fresh folder in
the session's shared checkpoint directory and return what they read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lapse.operators import checks
from lapse.operators.ranking import materialize
from lapse.plans import (
    approx, backtest, churn, cohorts, drift, drivers, features, forecast, model, movements, offers,
    panel, phrases, profile, repurchase, rfm, routes, scoring, value,
)
from lapse.session import work_folder
from lapse.sources import ingest, keys, layout, loader, sql
from lapse.sources.schemas import RAW
from lapse.sources.tables import Tables


def _t(spark: SparkSession, folder: str) -> Tables:
    return Tables.read(spark, folder)


def order_span(spark: SparkSession, folder: str) -> DataFrame:
    return profile.order_span(_t(spark, folder))


def order_null_profile(spark: SparkSession, folder: str) -> DataFrame:
    return profile.order_null_profile(_t(spark, folder))


def order_status_counts(spark: SparkSession, folder: str) -> DataFrame:
    return profile.order_status_counts(_t(spark, folder))


def repeat_purchase_rate(spark: SparkSession, folder: str) -> DataFrame:
    return profile.repeat_purchase_rate(_t(spark, folder))


def delivered_orders_per_customer_id(spark: SparkSession, folder: str) -> DataFrame:
    return profile.delivered_orders_per_customer_id(_t(spark, folder))


def filter_selectivity(spark: SparkSession, folder: str) -> DataFrame:
    return profile.filter_selectivity(_t(spark, folder))


def table_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    return profile.table_row_counts(_t(spark, folder))


def churn_labels(spark: SparkSession, folder: str) -> DataFrame:
    return churn.churn_labels(_t(spark, folder))


def churn_rate_overall(spark: SparkSession, folder: str) -> DataFrame:
    return churn.churn_rate_overall(_t(spark, folder))


def churn_by_state(spark: SparkSession, folder: str) -> DataFrame:
    return churn.churn_by_state(_t(spark, folder))


def churn_by_first_order_month(spark: SparkSession, folder: str) -> DataFrame:
    return churn.churn_by_first_order_month(_t(spark, folder))


def churn_by_payment_type(spark: SparkSession, folder: str) -> DataFrame:
    return churn.churn_by_payment_type(_t(spark, folder))


def churn_by_spend_tier(spark: SparkSession, folder: str) -> DataFrame:
    return churn.churn_by_spend_tier(_t(spark, folder))


def churn_rate_by_horizon(spark: SparkSession, folder: str) -> DataFrame:
    return churn.churn_rate_by_horizon(_t(spark, folder))


def top_customers_by_value(spark: SparkSession, folder: str) -> DataFrame:
    return value.top_customers_by_value(_t(spark, folder))


def monthly_revenue_change(spark: SparkSession, folder: str) -> DataFrame:
    return value.monthly_revenue_change(_t(spark, folder))


def cumulative_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return value.cumulative_revenue(_t(spark, folder))


def order_sequence(spark: SparkSession, folder: str) -> DataFrame:
    return value.order_sequence(_t(spark, folder))


def top_order_sequence(spark: SparkSession, folder: str) -> DataFrame:
    return value.top_order_sequence(_t(spark, folder))


def frequency_segments(spark: SparkSession, folder: str) -> DataFrame:
    return value.frequency_segments(_t(spark, folder))


def monthly_active_people(spark: SparkSession, folder: str) -> DataFrame:
    return value.monthly_active_people(_t(spark, folder))


def approx_monthly_active_people(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_monthly_active_people(_t(spark, folder))


def approx_people_per_state(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_people_per_state(_t(spark, folder))


def approx_spend_quartile_bounds(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_spend_quartile_bounds(_t(spark, folder))


def cohort_assignment(spark: SparkSession, folder: str) -> DataFrame:
    return cohorts.cohort_assignment(_t(spark, folder))


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    return cohorts.cohort_retention(_t(spark, folder))


def retention_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return cohorts.write_retention_matrix(_t(spark, folder),
                                          work_folder(spark, "retention_matrix"))


def rfm_segments(spark: SparkSession, folder: str) -> DataFrame:
    return rfm.rfm_segments(_t(spark, folder))


def rfm_segment_summary(spark: SparkSession, folder: str) -> DataFrame:
    return rfm.rfm_segment_summary(_t(spark, folder))


def customer_features(spark: SparkSession, folder: str) -> DataFrame:
    return features.publish_features(_t(spark, folder))


def model_input(spark: SparkSession, folder: str) -> DataFrame:
    """The features are stored first, so the median does not compute them a second time."""
    return features.model_input(
        materialize(features.customer_features(_t(spark, folder)), "features"))


def stratified_split(spark: SparkSession, folder: str) -> DataFrame:
    return model.stratified_split(materialize(model_input(spark, folder), "model-rows"))


def class_balance(spark: SparkSession, folder: str) -> DataFrame:
    return model.class_balance(stratified_split(spark, folder))


def _split_rows(spark: SparkSession, folder: str):
    rows = materialize(model_input(spark, folder), "model-rows")
    split = model.stratified_split(rows)
    return rows, split


def standardize(spark: SparkSession, folder: str) -> DataFrame:
    rows, split = _split_rows(spark, folder)
    z_rows, _ = model.standardize(rows, split)
    return z_rows.select(model.PERSON, "split", *model.Z_FEATURES)


def class_weights(spark: SparkSession, folder: str) -> DataFrame:
    rows, split = _split_rows(spark, folder)
    train = rows.join(split.where("split = 'train'").select(model.PERSON), model.PERSON)
    return model.class_weights(train)


def _fitted(spark: SparkSession, folder: str):
    rows, split = _split_rows(spark, folder)
    z_rows, stats = model.standardize(rows, split)
    z_rows = materialize(z_rows, "model-scaled")
    train = z_rows.where("split = 'train'")
    return rows, z_rows, train, model.class_weights(train), stats


def fit_logistic(spark: SparkSession, folder: str) -> DataFrame:
    _, z_rows, train, weights, _ = _fitted(spark, folder)
    fitted = model.fit_logistic(train, weights)
    return model.predict_logistic(fitted, z_rows.where("split = 'test'"))


def logistic_coefficients(spark: SparkSession, folder: str) -> DataFrame:
    _, _, train, weights, _ = _fitted(spark, folder)
    return model.logistic_coefficients(model.fit_logistic(train, weights))


def fit_forest(spark: SparkSession, folder: str) -> DataFrame:
    _, z_rows, train, weights, stats = _fitted(spark, folder)
    forest = model.fit_forest(train, weights, stats=stats)
    return model.predict_forest(forest, z_rows.where("split = 'test'"), stats)


def forest_importances(spark: SparkSession, folder: str) -> DataFrame:
    _, _, train, weights, stats = _fitted(spark, folder)
    return model.forest_importances(model.fit_forest(train, weights, stats=stats))


def model_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    rows, _, train, weights, stats = _fitted(spark, folder)
    forest = model.fit_forest(train, weights, stats=stats)
    return model.model_roundtrip(rows, forest, stats, work_folder(spark, "models"))


def train_churn_models(spark: SparkSession, folder: str) -> DataFrame:
    run = model.train_churn_models(model_input(spark, folder), work_folder(spark, "models"))
    return run.summary


def score_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Fit and persist the forest, then score everyone from the saved model."""
    models = work_folder(spark, "models")
    _, _, train, weights, stats = _fitted(spark, folder)
    model.save_models(models, model.fit_forest(train, weights, stats=stats), stats)
    predictions = model.score_customers(model_input(spark, folder), models)
    return model.write_predictions(predictions, work_folder(spark, "predictions"))


def check_primary_keys(spark: SparkSession, folder: str) -> DataFrame:
    return checks.check_primary_keys(_t(spark, folder))


def check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    return checks.check_foreign_keys(_t(spark, folder))


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    return checks.check_not_null(_t(spark, folder))


def check_types(spark: SparkSession, folder: str) -> DataFrame:
    return checks.check_types(_t(spark, folder))


def check_soft_links(spark: SparkSession, folder: str) -> DataFrame:
    return checks.check_soft_links(_t(spark, folder))


def load_dataset(spark: SparkSession, folder: str) -> DataFrame:
    return loader.load_dataset(_t(spark, folder), work_folder(spark, "load"))


def csv_ingest(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.typed_products(_t(spark, folder).products)


def sql_query(spark: SparkSession, folder: str) -> DataFrame:
    return sql.run_sql(_t(spark, folder), sql.packaged_query("revenue_by_category"))


def review_surrogate_key(spark: SparkSession, folder: str) -> DataFrame:
    return keys.with_surrogate_key(_t(spark, folder).reviews, "review_pk")


def partitioned_layout(spark: SparkSession, folder: str) -> DataFrame:
    path = work_folder(spark, "payments_by_type")
    layout.write_partitioned(_t(spark, folder).payments, path, "payment_type")
    return layout.read_partition(spark, path, RAW["order_payments"], "payment_type", "voucher")


def bucketed_layout(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return layout.bucketed_join(spark, t.orders, t.customers, work_folder(spark, "bucketed"))


def churn_by_delivery_delay(spark: SparkSession, folder: str) -> DataFrame:
    return drivers.churn_by_delivery_delay(_t(spark, folder))


def churn_by_review_score(spark: SparkSession, folder: str) -> DataFrame:
    return drivers.churn_by_review_score(_t(spark, folder))


def seller_retention(spark: SparkSession, folder: str) -> DataFrame:
    return drivers.seller_retention(_t(spark, folder))


def revenue_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return value.revenue_by_category(_t(spark, folder))


def repurchase_survival(spark: SparkSession, folder: str) -> DataFrame:
    return repurchase.repurchase_survival(_t(spark, folder))


def inter_order_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return repurchase.inter_order_gaps(_t(spark, folder))


def train_once_score_later(spark: SparkSession, folder: str) -> DataFrame:
    """Store features and a forest, score everyone twice from the files, report by risk band."""
    features_path, model_path, predictions_path = (
        work_folder(spark, name) for name in ("features", "models", "predictions"))
    scoring.store_features(_t(spark, folder), features_path)
    scoring.train(spark, features_path, model_path)
    for scored_at in ("2023-08-30 00:00:00", "2023-08-31 00:00:00"):
        scoring.score(spark, features_path, model_path, predictions_path, scored_at)
    return scoring.risk_bands(spark, features_path, predictions_path)


def churn_training_panel(spark: SparkSession, folder: str) -> DataFrame:
    return panel.churn_training_panel(_t(spark, folder))


def walk_forward_backtest(spark: SparkSession, folder: str) -> DataFrame:
    return backtest.walk_forward_backtest(churn_training_panel(spark, folder))


def winback_offers(spark: SparkSession, folder: str) -> DataFrame:
    return offers.write_offers(_t(spark, folder), work_folder(spark, "offers"))


def delivery_routes(spark: SparkSession, folder: str) -> DataFrame:
    return routes.delivery_routes(_t(spark, folder))


def monthly_customer_movements(spark: SparkSession, folder: str) -> DataFrame:
    return movements.monthly_customer_movements(_t(spark, folder))


def retention_wide(spark: SparkSession, folder: str) -> DataFrame:
    return cohorts.retention_wide(cohort_retention(spark, folder))


def feature_drift(spark: SparkSession, folder: str) -> DataFrame:
    return drift.feature_drift(churn_training_panel(spark, folder))


def spend_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return forecast.spend_forecast(_t(spark, folder), work_folder(spark, "forecasts"))


def churn_phrases(spark: SparkSession, folder: str) -> DataFrame:
    return phrases.churn_phrases(_t(spark, folder))
