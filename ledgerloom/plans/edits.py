"""Updates, inserts and deletes of contract rows.

A row's *versions* are the originally ingested row and each of its edits. The current version is the one
with the latest timestamp, with ties broken by the highest edit id.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.money import zero_if_null, to_money
from ledgerloom.operators.aggregates import dedupe_by_key, union_sources
from ledgerloom.operators.running import with_previous_row, with_running_total
from ledgerloom.plans import bronze, lines
from ledgerloom.storage.scratch import materialize

KEY_COLUMNS = ["sheet_id", "row_pos"]
VERSION_COLUMNS = ["edited_at", "edit_id"]

_TERM_COLUMNS = ("branch_id", "id_data", "num_parcelas", "valor_parcela")
_DETAIL_COLUMNS = ("tipo_produto", "nome", "whatsapp", "vendedor")


def build_initial_versions(contract_rows: DataFrame) -> DataFrame:
    """Convert contract rows to initial versions, which any edit supersedes."""
    null_version_cols = {
        "edited_at": F.lit(None).cast("timestamp_ntz"),
        "edit_id": F.lit(None).cast("bigint"),
    }
    return _read(contract_rows).withColumns(
        {**null_version_cols, "deleted": F.lit(False)}
    )


def build_edit_versions(edits: DataFrame) -> DataFrame:
    """Convert upserts and deletes to contract line versions. Other edit kinds are ignored."""
    kind = F.col("edit_kind")
    return _read(edits.filter(kind.isin("upsert", "delete"))).withColumn(
        "deleted", kind == "delete"
    )


def deciding(versions: DataFrame) -> DataFrame:
    """Return the latest version of each row."""
    return dedupe_by_key(versions, KEY_COLUMNS, VERSION_COLUMNS)


def summarize_edit_impact(contract_rows: DataFrame, edits: DataFrame) -> DataFrame:
    """Preview a merge of `edits`: affected row counts and before/after values per branch and `effect`.

    Each version is attributed to its own branch, so a contract that changes branch is reported as
    'moved_out' in the old branch and 'moved_in' in the new one.
    """
    state = F.struct(
        F.struct(*_TERM_COLUMNS).alias("terms"),
        F.struct(*_DETAIL_COLUMNS).alias("details"),
        "valor_total",
    )
    edited_keys = edits.select(*KEY_COLUMNS).distinct()
    before = build_initial_versions(
        contract_rows.join(edited_keys, KEY_COLUMNS, "semi")
    ).select(*KEY_COLUMNS, state.alias("before"))
    after_state = F.when(~F.col("deleted"), state).alias("after")
    after = deciding(
        build_edit_versions(edits).select(
            *KEY_COLUMNS, *VERSION_COLUMNS, "branch_id", after_state
        )
    )
    effect = (
        F.when(F.equal_null("before", "after"), "none")
        .when(F.isnull("before"), "added")
        .when(F.isnull("after"), "deleted")
        .when(F.equal_null("before.terms", "after.terms"), "details_changed")
        .otherwise("terms_changed")
    )

    def build_impact(
        branch: Column, change_type: Column, old: Column, new: Column
    ) -> Column:
        return F.struct(
            branch.alias("branch_id"),
            change_type.alias("effect"),
            old.alias("old"),
            new.alias("new"),
        )

    old_branch = F.col("before.terms.branch_id")
    new_branch = F.col("after.terms.branch_id")
    old = F.col("before.valor_total")
    new = F.col("after.valor_total")
    zero = to_money(F.lit(0))
    transfer = F.array(
        build_impact(old_branch, F.lit("moved_out"), old, zero),
        build_impact(new_branch, F.lit("moved_in"), zero, new),
    )
    in_place = F.array(
        build_impact(F.coalesce(old_branch, "branch_id"), effect, old, new)
    )
    return (
        after.join(before, KEY_COLUMNS, "left")
        .select(
            F.inline(F.when(old_branch != new_branch, transfer).otherwise(in_place))
        )
        .groupBy("branch_id", "effect")
        .agg(
            F.count("*").alias("contracts"),
            zero_if_null(F.sum("old")).alias("value_before"),
            zero_if_null(F.sum("new")).alias("value_after"),
        )
    )


def build_version_history(contract_rows: DataFrame, edits: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each row, with `version_no`, `edit_id`, `valid_from` and `valid_to`.

    No-op edits and deletes do not create a version. Only edited rows are sorted, in blocks of
    one hour.
    """
    state = F.when(~F.col("deleted"), F.struct(*_TERM_COLUMNS, *_DETAIL_COLUMNS)).alias(
        "state"
    )
    initial = build_initial_versions(contract_rows)
    edited = build_edit_versions(edits)
    edited_keys = edited.select(*KEY_COLUMNS).distinct()
    events = union_sources(
        initial.join(edited_keys, KEY_COLUMNS, "semi"), edited
    ).select(*KEY_COLUMNS, *VERSION_COLUMNS, state)
    hour = F.struct(
        F.to_date("edited_at").alias("day"), F.hour("edited_at").alias("hour")
    )
    lagged = with_previous_row(
        materialize(events, "edit-events"),
        "previous",
        ["state"],
        KEY_COLUMNS,
        hour,
        VERSION_COLUMNS,
    )
    changes = materialize(
        lagged.filter(~F.equal_null("state", "previous.state")), "changes"
    )

    is_new_version = F.isnotnull("state")
    numbered = with_running_total(
        changes,
        "version_no",
        is_new_version.cast("int"),
        KEY_COLUMNS,
        hour,
        VERSION_COLUMNS,
    )
    closed_version = (F.col("version_no") - is_new_version.cast("int")).alias(
        "version_no"
    )
    end_times = numbered.filter(F.isnotnull("previous.state")).select(
        *KEY_COLUMNS, closed_version, F.col("edited_at").alias("valid_to")
    )
    versions = numbered.filter(is_new_version).join(
        end_times, [*KEY_COLUMNS, "version_no"], "left"
    )
    unedited = initial.join(edited_keys, KEY_COLUMNS, "anti").select(
        *KEY_COLUMNS, F.lit(1).alias("version_no"), state
    )
    return union_sources(versions, unedited).select(
        *KEY_COLUMNS,
        "version_no",
        "state.*",
        "edit_id",
        F.col("edited_at").alias("valid_from"),
        "valid_to"
    )


def _read(df: DataFrame) -> DataFrame:
    return lines.contracts(bronze.contracts(df)).withColumnRenamed(
        "data_primeira_parcela", "id_data"
    )
