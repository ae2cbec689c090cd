"""Tests that approximate aggregates stay within their stated error bounds."""

from collections import Counter, defaultdict

from ledgerloom.queries import customers, sales
from tests.support.tables import query_sql_spec


def test_approx_active_customers_are_within_five_percent(spark, data_dir):
    names_by_group = defaultdict(list)
    for row in query_sql_spec(
        data_dir, "purchases", "SELECT * FROM {} WHERE nome IS NOT NULL"
    ).to_pylist():
        for grain, date_key in [
            ("month", f"{row['sold']:%Y%m}01"),
            ("year", f"{row['sold']:%Y}0101"),
        ]:
            for unit in (row["origem"], "all"):
                names_by_group[grain, int(date_key), unit].append(row["nome"])

    estimates = customers.approx_active_customers(spark, data_dir).collect()

    assert sorted(row[:3] for row in estimates) == sorted(names_by_group)
    for row in estimates:
        names = names_by_group[row[:3]]
        assert row.purchases == len(names)
        assert abs(row.customers - len(set(names))) <= max(2, 0.05 * len(set(names)))


def test_approx_quantiles_are_input_values_within_rank_error(spark, data_dir):
    totals_by_group = defaultdict(list)
    for row in query_sql_spec(
        data_dir, "sold_contracts", "SELECT * FROM {} WHERE total IS NOT NULL"
    ).to_pylist():
        totals_by_group[row["tipo_produto"], row["paid"].year].append(row["total"])

    estimates = sales.approx_contract_quantiles(spark, data_dir).collect()

    assert Counter(row[:2] for row in estimates) == Counter(totals_by_group.keys())
    for row in estimates:
        values = totals_by_group[row[:2]]
        assert row.contracts == len(values)
        assert row.p50 <= row.p90 <= row.p99
        for quantile, estimate in [(0.5, row.p50), (0.9, row.p90), (0.99, row.p99)]:
            assert estimate in values
            assert sum(value < estimate for value in values) <= (
                quantile + 0.005
            ) * len(values)
            assert sum(value <= estimate for value in values) >= (
                quantile - 0.005
            ) * len(values)


def test_approx_frequent_names_finds_all_heavy_hitters_within_count_error(
    spark, data_dir
):
    estimates = customers.approx_frequent_names(spark, data_dir).collect()
    sources_by_list = {
        "seller": ("contracts", "vendedor"),
        "contract_customer": ("contracts", "nome"),
        "cash_customer": ("cash_sales", "nome"),
    }
    for list_name, (relation, column) in sources_by_list.items():
        exact_counts = Counter(
            query_sql_spec(data_dir, relation)[column].drop_null().to_pylist()
        )
        total_rows, list_estimates = exact_counts.total(), [
            row for row in estimates if row.list_name == list_name
        ]
        assert {
            name for name, count in exact_counts.items() if count >= 0.005 * total_rows
        } <= {row.nome for row in list_estimates}
        for row in list_estimates:
            assert row.list_rows == total_rows
            assert exact_counts[row.nome] >= 0.004 * total_rows
            assert (
                abs(row.estimated_rows - exact_counts[row.nome]) <= 0.001 * total_rows
            )
