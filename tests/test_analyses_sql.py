"""Every analysis with reference SQL agrees with DuckDB on the small and the dirty data."""

from __future__ import annotations

import pytest
from lapse.plans import (
    cohorts, features,
    value,
)
from lapse.sources import ingest, sql
from lapse.sources.tables import Tables
from tests.conftest import data_dir
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_model_input_and_matrix(spark, folder):
    path = data_dir(folder)
    t = Tables.read(spark, path)
    con = duck(path)
    assert_same(features.model_input(features.customer_features(t)),
                features.MODEL_INPUT_SQL, con)
    assert_same(cohorts.retention_matrix(cohorts.cohort_retention(t)),
                cohorts.RETENTION_MATRIX_SQL, con)
    assert_same(cohorts.retention_wide(cohorts.cohort_retention(t)),
                cohorts.RETENTION_WIDE_SQL, con)
    with pytest.raises(Exception, match="more than 3 months"):
        cohorts.retention_wide(cohorts.cohort_retention(t), months=3).collect()
    assert_same(ingest.typed_products(t.products), ingest.CSV_INGEST_SQL, con)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_revenue_by_category_adds_up(spark, folder):
    t = Tables.read(spark, data_dir(folder))
    total = value.monthly_revenue(t).agg({"total_revenue": "sum"}).first()[0]
    query = sql.run_sql(t, sql.packaged_query("revenue_by_category"))
    assert query.agg({"revenue": "sum"}).first()[0] == total
    assert sorted(query.collect(), key=str) == sorted(value.revenue_by_category(t).collect(), key=str)
