"""Query plan properties that small outputs cannot verify: skew handling, predicate pushdown and pruning."""

import re
from datetime import date
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from ledgerloom.functions.dates import month_key
from ledgerloom.jobs import refresh, tables
from ledgerloom.jobs.schedule_store import read_schedule, write_schedule
from ledgerloom.operators import near_matches
from ledgerloom.operators.instalments import TERM_COLUMNS, estimate_expansion_size
from ledgerloom.operators.joins import find_hot_keys
from ledgerloom.operators.keys import add_sequential_key
from ledgerloom.operators.ranking import rank_in_period
from ledgerloom.plans import bronze, intake, pnl, receivables, silver
from ledgerloom.plans.sellers import totals_by_period
from ledgerloom.queries import all_queries
from ledgerloom.queries.books import QueryContext
from ledgerloom.session import run_concurrently
from ledgerloom.sources.landing import CSV, XLSX, read_archive
from ledgerloom.storage.folders import SharedPath
from ledgerloom.storage.journal import KeyedJournal
from ledgerloom.storage.scratch import materialize, scratch_folder, temporary_results
from ledgerloom.storage.warehouse import Warehouse
from tests.support.tables import assert_same_rows


def get_physical_plan(df, executed=False):
    if executed:
        df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def largest_task_share(df):
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.fixture
def books(spark, sample_dir, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    return QueryContext(spark, sample_dir)


@pytest.fixture
def like_a_cluster(configure):
    """Simulate cluster scale by disabling automatic broadcast joins and lowering AQE thresholds to a few kilobytes."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        }
    )


def make_skewed_df(spark, num_rows=60_000):
    """Build a DataFrame where half the rows have the hot key -1 and the remaining keys have 20 rows each."""
    key = F.when(F.col("id") % 2 == 0, -1).otherwise(F.floor(F.col("id") / 40))
    row_pos = F.floor(F.when(key < 0, F.col("id")).otherwise(F.col("id") % 40) / 2)
    return spark.range(num_rows, numPartitions=16).select(
        key.alias("key"), row_pos.alias("row_pos")
    )


def test_expenses_use_skew_join_for_large_sheet(spark, like_a_cluster):
    first_cell = (
        F.when(F.col("row_pos") == 1, "DESPESAS")
        .when(F.col("row_pos") == 5, "TOTAL")
        .otherwise("Pneus")
    )
    cells = F.array(first_cell, F.col("row_pos").cast("string"))
    grid = (
        make_skewed_df(spark)
        .selectExpr("key sheet_id", "row_pos", "1 branch_id", "2025 ano")
        .withColumn("cells", cells)
    )
    assert "SortMergeJoin(skew=true)" in get_physical_plan(
        bronze.expenses(grid), executed=True
    )


def test_seller_lookup_uses_skew_join_for_hot_key(spark, like_a_cluster):
    sales = make_skewed_df(spark).withColumn("vendedor", F.col("key").cast("string"))
    assert "SortMergeJoin(skew=true)" in get_physical_plan(
        silver.with_seller_id(sales, silver.dim_seller(sales)), executed=True
    )


def test_seller_lookup_salts_hot_keys_without_aqe(spark, like_a_cluster, configure):
    configure({"spark.sql.adaptive.enabled": "false"})
    sales = make_skewed_df(spark).withColumn("vendedor", F.col("key").cast("string"))
    sellers, [hot_keys] = silver.dim_seller(sales), find_hot_keys(sales, "vendedor")
    salted_df = silver.with_seller_id(sales, sellers, hot_keys)
    assert hot_keys == ["-1"]
    assert largest_task_share(salted_df) < 0.2
    assert_same_rows(salted_df, silver.with_seller_id(sales, sellers))


def test_sequential_key_spreads_hot_key_across_partitions(spark, like_a_cluster):
    keyed_df = add_sequential_key(make_skewed_df(spark), "id", ["key", "row_pos"])
    assert (
        keyed_df.groupBy(F.input_file_name()).count().agg(F.max("count")).first()[0]
        < 60_000 / 4
    )


def test_schedule_expansion_is_balanced_for_single_file_input(books):
    contracts = books.contracts().withColumn(
        "id_venda", F.xxhash64("sheet_id", "row_pos")
    )
    num_partitions, _ = estimate_expansion_size(contracts)
    assert num_partitions >= min(books.spark.sparkContext.defaultParallelism, 8)
    assert largest_task_share(silver.payment_schedule(contracts)) < 1.2 / num_partitions


def test_refresh_scales_partition_count_with_schedule_size(spark):
    contracts = (
        spark.range(100_000)
        .selectExpr("id", "9", "20250131", "6000")
        .toDF("id_venda", "valor_parcela", *TERM_COLUMNS)
    )
    schedule = refresh.SILVER_STAGES[-1]["payment_schedule"](
        SimpleNamespace(read={"fact_contracts": contracts}.get)
    )
    assert 100_000 * 6000 / schedule.rdd.getNumPartitions() < 4_000_000


def test_schedule_query_limits_instalments_per_partition(spark, tmp_path, monkeypatch):
    terms = ["TIMESTAMP_NTZ '2025-01-31' data_pagamento", "6000L quantidade_de_vezes"]
    contracts = spark.range(100_000).selectExpr(
        "1L sheet_id", "id row_pos", "1L branch_id", *terms
    )
    contracts.write.parquet(str(tmp_path / "contract_rows.parquet"))
    monkeypatch.setattr(
        tables,
        "publish",
        lambda warehouse, name, df, settings: df.rdd.getNumPartitions(),
    )
    num_partitions = all_queries()["payment_schedule"](spark, str(tmp_path))
    assert 100_000 * 6000 / num_partitions < 4_000_000


@pytest.fixture
def many_sales(spark, configure):
    """Return synthetic sales too large for one task, with the session set to a single shuffle partition."""
    configure(
        {
            "spark.sql.shuffle.partitions": "1",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    name_exprs = [
        "IF(id % 2 = 0, 'walk-in', string(id % 1000)) nome",
        "string(id % 500) vendedor",
    ]
    return spark.range(1_200_000).selectExpr(
        "1L sheet_id", "id row_pos", *name_exprs, "20250131 id_data", "9 valor_venda"
    )


def make_numbered_dimension(spark, entity):
    return spark.range(1000).selectExpr(f"id id_{entity}", f"string(id) nome_{entity}")


def test_contract_lookups_scale_beyond_configured_shuffle_partitions(spark, many_sales):
    customers = make_numbered_dimension(spark, "cliente")
    sellers = make_numbered_dimension(spark, "vendedor")
    fact = silver.fact_contracts(many_sales, customers, sellers)
    assert largest_task_share(fact) < 0.45
    assert (
        fact.filter(
            "id_cliente <=> try_cast(nome AS bigint) AND id_vendedor = bigint(vendedor)"
        ).count()
        == 1_200_000
    )


def test_cash_sale_lookup_scales_beyond_configured_shuffle_partitions(
    spark, many_sales
):
    fact = silver.fact_cash_sales(many_sales, make_numbered_dimension(spark, "cliente"))
    assert largest_task_share(fact) < 0.45
    assert fact.filter("id_cliente <=> try_cast(nome AS bigint)").count() == 1_200_000


def test_large_fact_is_not_shuffled_when_dimensions_are_broadcast(
    spark, many_sales, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "10m"})
    customers = make_numbered_dimension(spark, "cliente")
    sellers = make_numbered_dimension(spark, "vendedor")
    fact = silver.fact_contracts(many_sales.coalesce(1), customers, sellers)
    assert largest_task_share(fact) == 1


def test_contract_id_assignment_scales_beyond_configured_shuffle_partitions(many_sales):
    keyed_df = silver.assign_contract_ids(
        many_sales.withColumn("nome", F.lit("walk-in"))
    )
    assert (
        keyed_df.groupBy(F.input_file_name()).count().agg(F.max("count")).first()[0]
        < 600_000
    )
    assert keyed_df.filter("id_venda = row_pos + 1").count() == 1_200_000


def test_customer_id_assignment_scales_beyond_configured_shuffle_partitions(many_sales):
    buyers = many_sales.selectExpr(
        "row_pos", "lpad(string(row_pos), 7, '0') nome", "string(NULL) whatsapp"
    )
    keyed_df = silver.dim_customer(
        buyers.filter("row_pos % 2 = 0"), buyers.filter("row_pos % 2 = 1")
    )
    assert (
        keyed_df.groupBy(F.input_file_name()).count().agg(F.max("count")).first()[0]
        < 600_000
    )
    assert keyed_df.filter("id_cliente = bigint(nome_cliente)").count() == 1_200_000


@pytest.mark.parametrize("hot_name", ["'walk-in'", "NULL"])
def test_customer_deduplication_scales_partitions_without_shuffling_hot_key(
    many_sales, hot_name
):
    buyers = many_sales.selectExpr(
        f"IF(row_pos % 2 = 0, {hot_name}, string(row_pos)) nome",
        "string(row_pos) whatsapp",
    )
    customers = silver.customers(buyers, buyers.limit(0))
    assert largest_task_share(customers) < 0.45
    assert re.search(
        r"REPARTITION_BY_NUM.*\n.*\n.*Filter NOT \(xxhash64",
        get_physical_plan(customers),
    )
    assert customers.count() == 600_001
    assert (
        customers.filter(
            f"whatsapp = IF(nome_cliente <=> {hot_name}, '0', nome_cliente)"
        ).count()
        == 600_001
    )


def test_daily_seller_aggregation_scales_beyond_configured_shuffle_partitions(
    many_sales,
):
    grain = [
        "row_pos div 12 id_vendedor",
        "20250101 + row_pos % 3 data_primeira_parcela",
        "row_pos % 2 valor_parcela",
    ]
    daily_totals = silver.fact_seller_daily(
        many_sales.selectExpr(*grain, "9 valor_total")
    )
    assert largest_task_share(daily_totals) < 0.45
    assert_same_rows(
        daily_totals.groupBy("total_vendas", "valor_total").count(), [(2, 18, 600_000)]
    )


def test_monthly_seller_aggregation_scales_beyond_configured_shuffle_partitions(
    many_sales,
):
    grain = [
        "row_pos div 4 id_vendedor",
        "20250101 + row_pos % 2 * 100 + row_pos % 4 id_data",
    ]
    daily_totals = many_sales.selectExpr(*grain, "1 total_vendas", "9 valor_total")
    monthly_totals = totals_by_period(daily_totals, month_key("id_data"), "id_vendedor")
    assert largest_task_share(monthly_totals) < 0.45
    expected = [(20250101, 2, 18, 300_000), (20250201, 2, 18, 300_000)]
    assert_same_rows(
        monthly_totals.groupBy("id_data", "total_vendas", "valor_total").count(),
        expected,
    )


def make_names_with_common_prefix(spark):
    """Build synthetic names whose first two thirds are identical. Only the last two are one edit apart."""
    suffixes = spark.range(2000).select(
        F.md5(F.col("id").cast("string")).substr(1, 10).alias("name")
    )
    suffixes = suffixes.union(
        spark.createDataFrame([("nascimento",), ("nassimento",)], ["name"])
    )
    return suffixes.select(
        F.concat(F.lit("maria aparecida dos "), "name").alias("name")
    )


def test_names_with_common_prefix_are_not_materialized_or_shuffled_per_position(
    spark, monkeypatch
):
    materialized = []
    monkeypatch.setattr(
        near_matches,
        "materialize",
        lambda df, purpose: materialized.append(df) or materialize(df, purpose),
    )
    pairs = near_matches.find_one_edit_pairs(
        make_names_with_common_prefix(spark), "name"
    ).select("a.name", "b.name")
    assert_same_rows(
        pairs, [("maria aparecida dos nascimento", "maria aparecida dos nassimento")]
    )
    assert materialized[-1].count() == 2
    assert get_physical_plan(materialized[-1]).count("Exchange") == 1


def test_common_name_prefix_does_not_skew_groups(spark):
    group_sizes = (
        near_matches._group_halves_by_context(
            make_names_with_common_prefix(spark), "name"
        )
        .groupBy("_group")
        .count()
    )
    assert group_sizes.agg(F.max("count")).first()[0] == 2


def test_period_and_sheet_windows_are_partitioned_by_block(spark, books):
    ranked_df = rank_in_period(make_skewed_df(spark), "key", "row_pos")
    for df in (ranked_df, books.gateway_forecast(), books.targets("cash")):
        windows = [
            line for line in get_physical_plan(df).splitlines() if "Window [" in line
        ]
        assert windows
        assert all("_block" in window for window in windows)


def test_monthly_cash_pushes_down_filters_prunes_columns_and_parses_dates_once(books):
    plan = get_physical_plan(pnl.build_monthly_cash(books.sales(), books.expenses()))
    assert (
        "PushedFilters: [IsNotNull(data_venda), IsNotNull(mes), Not(EqualNullSafe(nome,Estimativa))]"
        in plan
    )
    assert (
        "ReadSchema: struct<nome:string,data_venda:string,mes:string,valor_receita:string>"
        in plan
    )
    assert plan.count("concat_ws(-") == 1
    assert not re.search("Python|Cartesian|NestedLoop", plan)


def test_receivables_scan_four_contract_columns_once(books):
    [columns] = re.findall(
        "ReadSchema: struct<(.*)>",
        get_physical_plan(receivables.due_by_month(books.contracts(), [])),
    )
    assert re.findall(r"(\w+):", columns) == [
        "data_pagamento",
        "quantidade_de_vezes",
        "valor_texto",
        "valor_numero",
    ]


@pytest.mark.parametrize("keys", [3, 1500])
def test_journal_lookup_pushes_down_bucket_filter_for_any_key_count(
    spark, folder, keys
):
    journal = KeyedJournal(
        folder, "id bigint", ["id"], compact=lambda df: df.distinct()
    )
    journal.open(spark.range(2000))
    matched_df = journal.rows_with_keys(spark.range(keys), before=0)
    assert "PushedFilters: [In(bucket" in get_physical_plan(matched_df)
    assert_same_rows(matched_df, spark.range(keys))
    assert journal.rows_with_keys(spark.range(0), before=0).isEmpty()


def test_ingestion_parses_files_once_without_shuffle(spark, sample_dir):
    exports = intake.validate_exports(read_archive(spark, sample_dir, CSV))
    revenue_plan = get_physical_plan(intake.revenue_rows(exports))
    contracts_plan = get_physical_plan(
        intake.contract_rows(
            intake.validate_workbooks(read_archive(spark, sample_dir, XLSX))
        )
    )
    expenses_plan = get_physical_plan(
        bronze.unpivot_expense_cells(intake.extract_expense_rows(exports))
    )
    targets_plan = get_physical_plan(
        bronze.extract_target_lines(intake.extract_target_rows(exports))
    )
    assert (
        "Exchange" not in revenue_plan + contracts_plan + expenses_plan + targets_plan
    )
    assert (
        revenue_plan.count("RLIKE")
        == contracts_plan.count("MapInArrow")
        == expenses_plan.count("FileScan")
        == 1
    )


def test_expense_layouts_are_computed_once_for_three_tables(
    spark, awkward_dir, monkeypatch
):
    plans = []
    monkeypatch.setattr(
        tables,
        "publish",
        lambda warehouse, name, df, settings: plans.append(get_physical_plan(df)) or df,
    )
    all_queries()["bronze_expenses"](spark, awkward_dir)
    assert len(plans) == 3 and "Aggregate" not in "".join(plans)


def test_profile_avoids_sort_and_rollup_avoids_expand(spark, sample_dir):
    profile_plan = get_physical_plan(all_queries()["profile_tables"](spark, sample_dir))
    assert (
        not re.search("Sort|Join|rangepartitioning", profile_plan)
        and profile_plan.count("FileScan") == 2
    )
    rollup_plan = get_physical_plan(
        all_queries()["product_rollup"](spark, sample_dir), executed=True
    )
    assert "Expand" not in rollup_plan and rollup_plan.count("FileScan") == 1


def test_schedule_year_filter_prunes_partitions(spark):
    warehouse = Warehouse.scratch(spark)
    rows = [(1, 9, 20241130, 4), (2, 9, 99991201, 2)]
    contracts = spark.createDataFrame(
        rows, ["id_venda", "valor_parcela", *TERM_COLUMNS]
    )
    tables.publish(warehouse, "payment_schedule", silver.payment_schedule(contracts))
    year_df = warehouse.sql("SELECT id_data FROM payment_schedule WHERE ano = 2025")
    assert re.search(
        r"PartitionFilters: \[.*ano#\d+ = 2025", get_physical_plan(year_df)
    )
    assert_same_rows(year_df, [(20250130,), (20250228,)])
    partition_dirs = [
        name for name in warehouse.location("payment_schedule").names() if "=" in name
    ]
    assert partition_dirs == ["ano=0", "ano=2024", "ano=2025"]


@pytest.mark.parametrize(
    ("calendar", "years"),
    [("2018-01-01/2030-12-31", [0, 2024]), ("2004-01-01/2004-12-31", [0, 2004])],
)
def test_years_outside_calendar_share_partition_without_losing_rows(
    spark, configure, calendar, years
):
    configure({"spark.ledgerloom.calendar": calendar})
    context = QueryContext(spark, "")
    contracts = spark.createDataFrame(
        [(1, 9, 20041215, 2), (2, 9, 20240110, 1)],
        ["id_venda", "valor_parcela", *TERM_COLUMNS],
    )
    stored_df = context.publish("payment_schedule", silver.payment_schedule(contracts))
    assert_same_rows(
        stored_df.select("id_data"), [(20041215,), (20050115,), (20240110,)]
    )
    partition_dirs = [
        name
        for name in context.warehouse.location("payment_schedule").names()
        if "=" in name
    ]
    assert partition_dirs == [f"ano={year}" for year in years]


def test_date_range_read_prunes_month_partitions(spark, folder, tmp_path):
    contract = spark.createDataFrame(
        [(1, 1, 9, 20250131, 4)],
        ["sheet_id", "row_pos", "valor_parcela", *TERM_COLUMNS],
    )
    write_schedule(contract, folder / "due")
    for month in (20250101, 20250401):
        # Add a corrupt file so the read fails if this partition is scanned.
        (tmp_path / "due" / f"due_month={month}" / "part-damaged.parquet").write_text(
            "not Parquet"
        )
    schedule = read_schedule(folder / "due", date(2025, 2, 10), date(2025, 3, 30))
    assert [row.id_data for row in schedule.collect()] == [20250228]


def test_schedule_write_partitions_by_month_without_shuffling_instalments(
    spark, folder, monkeypatch
):
    written_dfs = []
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda writer, path, partitionBy: written_dfs.append(writer._df),
    )
    contracts = spark.range(8000).selectExpr("1", "id", "9", "20220715", "60")
    write_schedule(
        contracts.toDF("sheet_id", "row_pos", "valor_parcela", *TERM_COLUMNS),
        folder / "due",
    )
    [schedule] = written_dfs
    assert "Exchange" not in get_physical_plan(schedule).split("Generate")[0]
    num_files = schedule.select(F.spark_partition_id(), "due_month").distinct().count()
    assert num_files <= 60 + 12 * schedule.rdd.getNumPartitions()


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get(
        "spark.checkpoint.dir", None
    ) or spark.sparkContext.getCheckpointDir().removeprefix("file:")
    assert all(
        checkpoint_dir in path
        for path in materialize(spark.range(3), "numbers").inputFiles()
    )


def test_temporary_results_cleans_up_only_files_created_in_scope(spark):
    def materialize_file():
        return SharedPath(spark, materialize(spark.range(3), "numbers").inputFiles()[0])

    existing_file = materialize_file()
    with temporary_results():
        scoped_files = [materialize_file(), *run_concurrently(spark, materialize_file)]
        assert all(file.exists() for file in scoped_files)
    assert existing_file.exists() and not any(file.exists() for file in scoped_files)


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(session, "anything")
