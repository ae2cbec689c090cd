"""Test the models for holdout accuracy, data leakage and determinism."""

import unicodedata
from collections import defaultdict
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerloom.learning.expense_categories import suggest_categories
from ledgerloom.learning.product_type import impute_products
from ledgerloom.learning.revenue_forecast import forecast_revenue
from ledgerloom.learning.segments import segment_customers
from ledgerloom.plans.categories import build_standard_rules
from ledgerloom.queries import models
from ledgerloom.queries.books import QueryContext
from tests.support.tables import (
    assert_same_rows,
    read_rows,
    query_sql_spec,
    to_sorted_tuples,
)
from tests.support.texts import is_one_edit_apart


def test_forecast_has_twelve_months_per_branch_with_actuals(spark, data_dir):
    revenue = defaultdict(int)
    for row in query_sql_spec(
        data_dir, "cash_sales", "SELECT * FROM {} WHERE sold IS NOT NULL"
    ).to_pylist():
        revenue[row["branch_id"], row["sold"].year, row["sold"].month] += (
            row["amount"] or 0
        )
    expected = [
        (
            branch,
            20250001 + 100 * m,
            revenue[branch, 2024, m],
            revenue[branch, 2025, m] if m <= 5 else None,
        )
        for branch in {branch for branch, year, _ in revenue if 2022 <= year <= 2024}
        for m in range(1, 13)
    ]
    forecast_df = models.learn_revenue_forecast(spark, data_dir)
    assert_same_rows(forecast_df.drop("predicted"), expected)
    assert all(0 <= row.predicted < float("inf") for row in forecast_df.collect())


@pytest.mark.parametrize(("scale", "allowed"), [("sf0.01", 1.25), ("sf0.1", 0.95)])
def test_forecast_error_against_seasonal_naive_baseline(
    spark, data_root, scale, allowed
):
    closed_months = (
        models.learn_revenue_forecast(spark, str(data_root / scale)).dropna().collect()
    )
    model_error = sum(abs(row.predicted - float(row.actual)) for row in closed_months)
    assert model_error <= allowed * float(
        sum(abs(row.baseline - row.actual) for row in closed_months)
    )


def test_forecast_is_independent_of_forecast_year_data_and_row_order(spark, sample_dir):
    sales_df = QueryContext(spark, sample_dir).sales()
    train_df = sales_df.where("id_data < 20250101").repartition(5)
    assert to_sorted_tuples(
        forecast_revenue(sales_df).drop("actual")
    ) == to_sorted_tuples(forecast_revenue(train_df).drop("actual"))


@pytest.mark.parametrize("growth", [0.5, 1.1, 2.0])
def test_forecast_captures_constant_seasonality_and_growth(spark, growth):
    rows = [
        (
            branch,
            year * 10000 + month * 100 + 5,
            branch * month * growth ** (year - 2022) * 100,
        )
        for branch in (1, 2)
        for year in (2022, 2023, 2024)
        for month in range(1, 13)
    ]
    forecast_df = forecast_revenue(
        spark.createDataFrame(rows, "branch_id long, id_data int, valor_venda double")
    )
    for row in forecast_df.collect():
        assert row.predicted == pytest.approx(growth * row.baseline)


def test_new_branch_does_not_inflate_growth(spark):
    branch_years = [(1, 2022), (1, 2023), (1, 2024), (2, 2024)]
    rows = [
        (branch, year * 10000 + month * 100 + 5, 100.0)
        for branch, year in branch_years
        for month in range(1, 13)
    ]
    forecast_df = forecast_revenue(
        spark.createDataFrame(rows, "branch_id long, id_data int, valor_venda double")
    )
    assert [
        row.predicted for row in forecast_df.where("branch_id = 2").collect()
    ] == pytest.approx([100] * 12)


def test_every_contract_outside_the_training_set_gets_a_known_product(spark, data_dir):
    valid_contracts = query_sql_spec(
        data_dir,
        "contracts",
        "SELECT * FROM {} WHERE paid IS NOT NULL AND n >= 1 AND instalment > 0",
    )
    contracts = {
        (row["sheet_id"], row["row_pos"]): row for row in valid_contracts.to_pylist()
    }
    train_keys = {
        key
        for key, row in contracts.items()
        if row["paid"].year < 2025 and row["tipo_produto"] is not None
    }

    imputed = models.impute_product_type(spark, data_dir).collect()

    assert sorted(row[:2] for row in imputed) == sorted(contracts.keys() - train_keys)
    assert {row.predicted for row in imputed} <= {
        contracts[key]["tipo_produto"] for key in train_keys
    }
    prediction_by_terms = {}
    for row in imputed:
        contract = contracts[row[:2]]
        assert row.tipo_produto == contract["tipo_produto"]
        assert row.subset == ("missing" if row.tipo_produto is None else "holdout")
        assert (
            prediction_by_terms.setdefault(
                (contract["n"], contract["instalment"]), row.predicted
            )
            == row.predicted
        )


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_product_imputation_meets_holdout_accuracy_threshold(spark, data_root, scale):
    holdout = (
        models.impute_product_type(spark, str(data_root / scale))
        .where("subset = 'holdout'")
        .collect()
    )
    assert np.mean([row.predicted == row.tipo_produto for row in holdout]) >= 0.8


def test_holdout_labels_do_not_leak_into_predictions(spark, sample_dir):
    contracts_df = QueryContext(spark, sample_dir).contracts()
    masked_df = contracts_df.withColumn(
        "tipo_produto", F.when(F.year("data_pagamento") < 2025, F.col("tipo_produto"))
    )
    imputed_df, masked_imputed_df = (
        impute_products(df, date(2025, 1, 1))
        for df in (contracts_df, masked_df.repartition(3))
    )
    columns = ["sheet_id", "row_pos", "predicted"]
    assert to_sorted_tuples(imputed_df.select(columns)) == to_sorted_tuples(
        masked_imputed_df.select(columns)
    )


def test_product_predictions_are_null_without_training_data(spark, awkward_dir):
    imputed_df = impute_products(
        QueryContext(spark, awkward_dir).contracts(), train_before=date.min
    )
    assert {row.predicted for row in imputed_df.collect()} == {None}


def fold(name):
    unaccented = "".join(
        char
        for char in unicodedata.normalize("NFD", name)
        if not unicodedata.combining(char)
    )
    return " ".join(filter(None, unaccented.lower().split(" ")))


def test_misspelt_expense_names_get_the_matching_rule_category(spark, data_dir):
    rules = {
        fold(row["nome_despesa"]): row["categoria"]
        for row in read_rows(data_dir, "expense_rules")
    }
    unmatched_sql = """
        SELECT nome_despesa, count(booked) AS expenses, coalesce(sum(amount) FILTER (booked IS NOT NULL), 0) AS valor
        FROM {} ANTI JOIN expense_rules USING (nome_despesa) WHERE nome_despesa IS NOT NULL GROUP BY ALL"""

    suggestions_df = models.suggest_expense_categories(spark, data_dir)

    assert_same_rows(
        suggestions_df.drop("suggested", "confidence"),
        query_sql_spec(data_dir, "expenses", unmatched_sql),
    )
    for row in suggestions_df.collect():
        name = fold(row.nome_despesa)
        matched_categories = {
            category
            for rule, category in rules.items()
            if rule == name or is_one_edit_apart(rule, name)
        }
        assert row.suggested in (
            matched_categories or {*rules.values(), "Despesas Administrativas"}
        )
        assert 0 <= row.confidence <= 1


def test_reworded_names_are_classified_and_unrelated_names_get_default_category(spark):
    expected = [
        ("Taxas e impostos", "Impostos"),
        ("TREINAMENTOS ", "Desenvolvimento Pessoal"),
        ("Landing pages", "Despesas Comerciais"),
        ("Aluguel da loja", "Despesas Administrativas"),
    ]
    rows = [(name, 20250101, 1) for name, _ in expected]
    expenses_df = spark.createDataFrame(rows, ["nome_despesa", "id_data", "valor"])
    assert_same_rows(
        suggest_categories(expenses_df, build_standard_rules(spark)).select(
            "nome_despesa", "suggested"
        ),
        expected,
    )


def test_every_contract_customer_is_in_a_segment(spark, data_dir):
    rfm_sql = """
        SELECT nome AS nome_cliente, DATE '2025-05-31' - max(paid) AS recency_days, count(*) AS contracts,
               sum(total) AS valor_total
        FROM {} WHERE nome IS NOT NULL AND total > 0 GROUP BY ALL"""
    segments_df = models.customer_segments(spark, data_dir)
    assert_same_rows(
        segments_df.drop("segment"), query_sql_spec(data_dir, "sold_contracts", rfm_sql)
    )
    assert {row.segment for row in segments_df.collect()} <= set(range(5))


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_segments_form_compact_clusters(spark, data_root, scale):
    customers = models.customer_segments(spark, str(data_root / scale)).toPandas()
    features = np.c_[
        customers.recency_days,
        np.log(customers.contracts),
        np.log(customers.valor_total.astype(float)),
    ]
    features, labels = (features - features.mean(axis=0)) / features.std(
        axis=0
    ), customers.segment.to_numpy()
    centroids = np.array(
        [features[labels == segment].mean(axis=0) for segment in range(5)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)

    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.9
    assert ((features - centroids[labels]) ** 2).sum() <= 0.4 * (features**2).sum()


def test_segments_are_independent_of_input_partitioning(spark, sample_dir):
    contracts_df = QueryContext(spark, sample_dir).contracts()
    assert to_sorted_tuples(segment_customers(contracts_df)) == to_sorted_tuples(
        segment_customers(contracts_df.repartition(7))
    )


def test_one_customer_forms_one_segment(spark, awkward_dir):
    single_customer_df = (
        QueryContext(spark, awkward_dir).contracts().where("nome = 'Balcão'")
    )
    assert [row.segment for row in segment_customers(single_customer_df).collect()] == [
        0
    ]
