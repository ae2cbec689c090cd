"""Queries that train and apply machine learning models on the sheet data."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.functions.money import MONEY
from ledgerloom.learning.expense_categories import suggest_categories
from ledgerloom.learning.product_type import impute_products
from ledgerloom.learning.revenue_forecast import forecast_revenue
from ledgerloom.learning.segments import segment_customers
from ledgerloom.operators.columns import conform_types
from ledgerloom.queries.books import QueryContext


def learn_revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each branch's monthly cash revenue for the current year, training on the previous three years."""
    ctx = QueryContext(spark, data_dir)
    return conform_types(
        forecast_revenue(ctx.sales(), ctx.settings),
        f"branch_id bigint, id_data int, predicted double, baseline {MONEY}, actual {MONEY}",
    )


def suggest_expense_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a category for each expense name that matches no rule, such as a misspelling, training on the rules."""
    ctx = QueryContext(spark, data_dir)
    return conform_types(
        suggest_categories(ctx.expenses(), ctx.table("expense_rules"), ctx.settings),
        f"nome_despesa string, expenses bigint, valor {MONEY}, suggested string, confidence double",
    )


def impute_product_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing contract product types, training on earlier years and testing on the current year."""
    ctx = QueryContext(spark, data_dir)
    year_start = ctx.settings.actuals_through.replace(month=1, day=1)
    return conform_types(
        impute_products(ctx.contracts(), train_before=year_start),
        "sheet_id bigint, row_pos bigint, subset string, tipo_produto string, predicted string",
    )


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster contract customers into five segments by recency, frequency and monetary value (RFM)."""
    ctx = QueryContext(spark, data_dir)
    return conform_types(
        segment_customers(ctx.contracts(), ctx.settings),
        f"nome_cliente string, recency_days int, contracts bigint, valor_total {MONEY}, segment int",
    )
