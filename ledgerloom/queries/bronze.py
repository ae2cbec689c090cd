"""Queries that each overwrite a bronze table and return it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.plans import bronze, intake, layouts
from ledgerloom.queries.books import QueryContext
from ledgerloom.settings import CASH, INSTALMENT
from ledgerloom.storage.scratch import materialize, temporary_results


@temporary_results()
def bronze_cash_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the cash sales from the revenue sheets, with parsed dates."""
    ctx = QueryContext(spark, data_dir)
    return ctx.publish("bronze_cash_sales", ctx.sale_rows())


@temporary_results()
def bronze_cash_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the cash sales together with the estimates entered in the same sheets."""
    ctx = QueryContext(spark, data_dir)
    return ctx.publish(
        "bronze_cash_forecast",
        bronze.cash_forecast(ctx.table("revenue_rows"), ctx.settings),
    )


@temporary_results()
def bronze_gateway_billing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the gateway billing records from the revenue sheets."""
    ctx = QueryContext(spark, data_dir)
    return ctx.publish(
        "bronze_gateway_billing",
        bronze.extract_gateway_billing(ctx.table("revenue_rows")),
    )


@temporary_results()
def bronze_gateway_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each sheet's gateway series, assigning consecutive months to undated rows."""
    ctx = QueryContext(spark, data_dir)
    forecast_df = bronze.gateway_forecast(ctx.table("revenue_rows"), ctx.settings)
    return ctx.publish("bronze_gateway_forecast", forecast_df)


@temporary_results()
def bronze_expenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the month columns in both blocks of each expense sheet and publish one table per business unit."""
    ctx = QueryContext(spark, data_dir)
    grid_df = ctx.table("expense_grid")
    layouts_df = materialize(layouts.detect_expense_layouts(grid_df), "layouts")
    cells_df = bronze.unpivot_expense_cells(
        layouts.get_valid_sheet_rows(grid_df, layouts_df), ctx.settings
    )
    cash_df, instalment_df, _ = ctx.publish_all(
        bronze_expenses_cash=cells_df.filter(F.col("origem") == CASH),
        bronze_expenses_instalment=cells_df.filter(F.col("origem") == INSTALMENT),
        unfit_expense_sheets=layouts.get_invalid_sheets(layouts_df),
    )
    return cash_df.unionByName(instalment_df)


@temporary_results()
def bronze_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the target sheets as one row per month, with both business units' cumulative targets."""
    ctx = QueryContext(spark, data_dir)
    grid_df = ctx.table("target_grid")
    layouts_df = materialize(layouts.detect_target_layouts(grid_df), "layouts")
    targets_df, _ = ctx.publish_all(
        bronze_targets=bronze.extract_target_lines(
            layouts.get_valid_sheet_rows(grid_df, layouts_df)
        ),
        unfit_target_sheets=layouts.get_invalid_sheets(layouts_df),
    )
    return targets_df


@temporary_results()
def bronze_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all valid contract workbooks as one typed table."""
    ctx = QueryContext(spark, data_dir)
    rows_df = intake.contract_rows(ctx.set_aside_unfit(ctx.workbooks("contracts")))
    return ctx.publish(
        "bronze_contracts",
        bronze.contracts(rows_df).withColumnRenamed("sheet_id", "file_id"),
    )


@temporary_results()
def bronze_income_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all valid budgeted income statements as one table, keeping account codes as strings."""
    ctx = QueryContext(spark, data_dir)
    rows_df = intake.extract_statement_rows(
        ctx.set_aside_unfit(ctx.workbooks("statement"))
    )
    budget_df = bronze.build_income_statement(rows_df, ctx.settings)
    return ctx.publish(
        "bronze_income_statement", budget_df.withColumnRenamed("sheet_id", "file_id")
    )
