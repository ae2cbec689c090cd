"""Row-level lineage from the four financial fact tables to their source sheets."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.dates import in_calendar, month_key
from ledgerloom.operators.aggregates import union_labelled
from ledgerloom.plans.silver import number_fact
from ledgerloom.session import run_concurrently
from ledgerloom.settings import CASH, DEFAULTS, INSTALMENT, Settings


def build_fact_lineage(
    sales: DataFrame,
    contracts: DataFrame,
    billing: DataFrame,
    expenses: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Build lineage from line items: each fact row's id, source sheet position, business unit, amount and month.

    The month is null for rows that are excluded from all monthly reports.
    """
    cash = F.lit(CASH)
    instalment = F.lit(INSTALMENT)
    first_payment_key = F.col("data_primeira_parcela")
    facts = {
        "fact_cash_sales": sales.withColumns(
            {"origem": cash, "valor": F.col("valor_venda")}
        ),
        "fact_contracts": contracts.withColumns(
            {
                "origem": instalment,
                "valor": F.col("valor_total"),
                "id_data": first_payment_key,
            }
        ),
        "fact_gateway_billing": billing.withColumns(
            {"origem": instalment, "valor": F.col("valor_faturado")}
        ),
        "fact_expenses": expenses,
    }
    passthrough_cols = ["branch_id", "origem", "id_data", "valor"]
    assign_id_tasks = [
        partial(number_fact, table_name, lines, "fact_id", *passthrough_cols)
        for table_name, lines in facts.items()
    ]
    lineage = union_labelled(
        "table_name",
        dict(zip(facts, run_concurrently(sales.sparkSession, *assign_id_tasks))),
    )
    return lineage.withColumn(
        "id_data",
        F.when(in_calendar("id_data", settings.calendar), month_key("id_data")),
    )
