"""An incrementally loaded customer dimension with stable surrogate keys, so fact table references stay valid."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.joins import join_null_safe
from ledgerloom.operators.keys import add_sequential_key
from ledgerloom.plans import silver
from ledgerloom.settings import INSTALMENT
from ledgerloom.storage.folders import SharedPath
from ledgerloom.storage.incremental import IncrementalTable
from ledgerloom.storage.scratch import materialize, temporary_results


def customer_table(folder: SharedPath) -> IncrementalTable:
    """Return the customer dimension table, partitioned by the load in which each customer first appeared."""
    schema = "id_cliente bigint, nome_cliente string, whatsapp string, empresa string, first_load int, updated boolean"
    return IncrementalTable(folder, schema, ["id_cliente"], partition="first_load")


@temporary_results()
def extend_customers(
    table: IncrementalTable, load: int, contracts: DataFrame, cash_sales: DataFrame
) -> None:
    """Upsert the customers from a numbered load.

    New customers get the next sequential ids, ordered by name. Existing customers keep their ids and are flagged
    as `updated` if the load contains their first contract or a phone number that sorts lower.
    """
    table.finish_staged_change()
    existing = table.read()
    incoming = silver.customers(contracts, cash_sales)
    max_id = existing.agg(F.max("id_cliente")).first()[0]
    if max_id is None:
        table.upsert(f"load-{load}", _assign_customer_keys(incoming, load, start=0))
        return

    incoming_renamed = incoming.withColumnsRenamed(
        {"whatsapp": "seen_whatsapp", "empresa": "seen_empresa"}
    )
    whatsapp = F.least("whatsapp", "seen_whatsapp")
    empresa = F.when(F.col("empresa") == INSTALMENT, INSTALMENT).otherwise(
        F.col("seen_empresa")
    )
    changes = materialize(
        join_null_safe(incoming_renamed, existing, ["nome_cliente"], "left")
        .filter(
            ~(F.equal_null("whatsapp", whatsapp) & F.equal_null("empresa", empresa))
        )
        .select(
            "id_cliente",
            "nome_cliente",
            whatsapp.alias("whatsapp"),
            empresa.alias("empresa"),
            "first_load",
        ),
        "customer-changes",
    )
    inserts = _assign_customer_keys(
        changes.filter(F.isnull("id_cliente")).drop("id_cliente"),
        load,
        start=max_id + 1,
    )
    updates = changes.filter(F.isnotnull("id_cliente")).withColumn(
        "updated", F.lit(True)
    )
    table.upsert(f"load-{load}", inserts.unionByName(updates))


def _assign_customer_keys(customers: DataFrame, load: int, start: int) -> DataFrame:
    keyed_customers = add_sequential_key(
        customers, "id_cliente", ["nome_cliente"], start
    )
    return keyed_customers.withColumns(
        {"first_load": F.lit(load), "updated": F.lit(False)}
    )
