"""Test the distributed operators against simple single-machine reference implementations."""

import calendar
import random
from collections import defaultdict
from datetime import date, datetime
from decimal import Decimal
from itertools import combinations, pairwise

import pytest
from pyspark.sql import functions as F

from ledgerloom.operators import audits, columns, periods
from ledgerloom.operators.aggregates import dedupe_by_key
from ledgerloom.operators.components import connected_components, link_by_shared_value
from ledgerloom.operators.instalments import with_due_month_range, expand_instalments
from ledgerloom.operators.joins import (
    find_hot_keys,
    join_dimension_lookup,
    join_null_safe,
    join_scalar_bound,
)
from ledgerloom.operators.keys import select_first_and_last_rows, add_sequential_key
from ledgerloom.operators.near_matches import find_one_edit_pairs
from ledgerloom.operators.ranking import rank_in_period
from ledgerloom.operators.running import with_running_total
from ledgerloom.operators.sheets import (
    ROWS_PER_BLOCK,
    cumulative_to_monthly,
    fill_monthly_dates,
)
from ledgerloom.settings import Calendar
from ledgerloom.sources.tables import literal_table
from tests.support.tables import assert_same_rows, to_sorted_tuples
from tests.support.texts import is_one_edit_apart

INSTALLMENT_SCHEMA = "data_primeira_parcela int, num_parcelas bigint"


@pytest.fixture
def draw():
    return random.Random(3)


@pytest.fixture(autouse=True)
def many_tasks(configure):
    """Disable AQE partition coalescing, which would run small inputs as a single task and hide most bugs."""
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


@pytest.mark.parametrize("size", [0, 3, 2000])
def test_sequential_keys_equal_positions_in_a_global_sort(spark, draw, size):
    rows = [
        (draw.choice(["hot", "hot", None, "É", "z", f"n{draw.random()}"]), position)
        for position in range(size)
    ]
    df = literal_table(spark, rows, "name string, place int").repartition(5)
    keyed_df = add_sequential_key(df, "id", ["name", "place"], start=2**40)
    assert_same_rows(
        keyed_df,
        [(2**40 + index, *row) for index, row in enumerate(to_sorted_tuples(rows))],
    )


@pytest.mark.parametrize("size", [0, 2, 5, 6, 7, 50])
def test_selects_first_and_last_rows_without_duplicates(spark, size):
    head_tail_df = select_first_and_last_rows(
        spark.range(size), "position", ["id"], rows=3
    )
    assert_same_rows(
        head_tail_df,
        [(index, index + 1) for index in range(size) if index < 3 or index >= size - 3],
    )


def test_dense_rank_handles_multiple_buckets_ties_and_nulls(spark, draw):
    amounts = [
        None,
        *[
            Decimal(draw.randrange(-(10**digits), 10**digits)) / 100
            for digits in (1, 3, 6, 17) * 40
        ],
    ]
    amounts += [Decimal(10**15) + Decimal(cents) / 100 for cents in range(5)]
    rows = [
        (seller, draw.choice([1, 1, 2]), draw.choice(amounts)) for seller in range(1500)
    ]

    def compute_dense_rank(period, amount):
        period_amounts = {
            other for _, month, other in rows if month == period and other is not None
        }
        return 1 + sum(amount is None or other > amount for other in period_amounts)

    ranked_df = rank_in_period(
        literal_table(spark, rows, "seller int, month int, sold decimal(18,2)"),
        "month",
        "sold",
    )
    assert_same_rows(ranked_df, [(*row, compute_dense_rank(*row[1:])) for row in rows])


def test_running_totals_carry_across_blocks(spark, draw):
    rows = [
        (draw.choice("aab"), position, draw.choice([None, -2, 5]))
        for position in range(300)
    ]
    df = literal_table(spark, rows, "name string, place int, step int")
    totals_df = with_running_total(
        df, "total", "step", ["name"], F.floor(F.col("place") / 7), ["place"]
    )
    expected = [
        (*row, sum(r[2] or 0 for r in rows[: row[1] + 1] if r[0] == row[0]))
        for row in rows
    ]
    assert_same_rows(totals_df, expected)


def test_cumulative_targets_reset_in_january(spark):
    rows = [
        (1, 9, 20241101, 100),
        (1, 2, 20241201, 120),
        (1, ROWS_PER_BLOCK, 20241201, 115),
        (1, 4, 20250101, 10),
    ]
    df = literal_table(
        spark,
        [*rows, (2, 1, 20250301, 7)],
        "sheet_id int, row_pos int, id_data int, total int",
    )
    monthly_df = cumulative_to_monthly(df, {"total": "month"}).select("total", "month")
    assert_same_rows(monthly_df, [(100, 100), (120, 20), (115, -5), (10, 10), (7, 7)])


def add_one_month(day):
    year, month = divmod(day.year * 12 + day.month, 12)
    return date(year, month + 1, min(day.day, calendar.monthrange(year, month + 1)[1]))


def get_filled_dates(spark, rows):
    df = literal_table(spark, rows, "sheet_id int, row_pos bigint, day string")
    return [row[2] for row in to_sorted_tuples(fill_monthly_dates(df, "day"))]


def test_date_fill_repeats_first_date_and_carries_clamped_day_forward(spark):
    rows = [
        (1, position, cell)
        for position, cell in enumerate(["31/01/2025", None, None, None])
    ]
    assert get_filled_dates(spark, rows) == [
        date(2025, 1, 31),
        date(2025, 1, 31),
        date(2025, 2, 28),
        date(2025, 3, 28),
    ]


@pytest.mark.parametrize("spacing", [1, ROWS_PER_BLOCK // 3, ROWS_PER_BLOCK * 2])
def test_filled_dates_equal_the_row_by_row_recurrence(spark, draw, spacing):
    parsed_dates = {
        "31/03/2023": date(2023, 3, 31),
        "30/12/2024": date(2024, 12, 30),
        "sem data": None,
    }
    rows, expected = [], []
    for sheet_id in range(30):
        filled_date = None
        for position in range(40):
            cell = (
                draw.choice(list(parsed_dates))
                if draw.random() < (0.5 if position < 3 else 0.04)
                else None
            )
            if cell:
                filled_date = parsed_dates[cell]
            elif filled_date and position > 1:
                filled_date = add_one_month(filled_date)
            rows.append((sheet_id, position * spacing, cell))
            expected.append(filled_date)
    assert get_filled_dates(spark, draw.sample(rows, len(rows))) == expected


def test_due_dates_are_offset_from_first_instalment(spark):
    contracts_df = literal_table(
        spark,
        [(20240131, 3), (20240131, 0), (20240131, -1), (20240131, None), (None, 2)],
        INSTALLMENT_SCHEMA,
    )
    assert to_sorted_tuples(expand_instalments(contracts_df).select("id_data")) == [
        (20240131,),
        (20240229,),
        (20240331,),
    ]


def test_outlier_instalment_count_is_fully_expanded(spark):
    schedule_df = expand_instalments(
        literal_table(spark, [(20000115, 100_001)], INSTALLMENT_SCHEMA)
    )
    stats_df = schedule_df.agg(
        F.count("*"), F.count_distinct("id_data"), F.max("id_data")
    )
    assert stats_df.first() == (100_001, 96_000, 99991215)


def test_expanding_instalments_by_year_returns_the_same_rows(spark):
    terms = [
        (20230028 + month * 100, count)
        for month in range(1, 13)
        for count in (1, 2, 11, 12, 13, 60)
    ]
    terms += [
        (20240131, 14),
        (20240131, 14),
        (10101, 3),
        (99981130, 20_001),
        (20240131, 0),
        (None, 2),
    ]
    contracts_df = literal_table(
        spark, [*terms, (20000715, 10_001)], INSTALLMENT_SCHEMA
    )
    assert_same_rows(
        expand_instalments(contracts_df, by_year=True),
        expand_instalments(contracts_df).toArrow(),
    )


def test_span_sums_clip_extreme_instalment_count_to_calendar(spark):
    spans_df = with_due_month_range(
        literal_table(spark, [(20300115, 2**63 - 1)], INSTALLMENT_SCHEMA)
    )
    assert periods.sum_over_spans(spans_df, [], {}, Calendar()).count() == 12


def test_span_sums_match_month_by_month_expansion(spark, draw):
    start_months = [2024 * 12 + draw.randrange(-30, 50) for _ in range(25)]
    rows = [
        (
            draw.choice("ab"),
            start,
            start + draw.randrange(-1, 9),
            draw.choice([None, 4, -4]),
        )
        for start in start_months
    ]
    amounts_by_key = defaultdict(list)
    for name, first_month, last_month, amount in rows:
        for month in range(max(first_month, 2024 * 12), min(last_month + 1, 2026 * 12)):
            amounts_by_key[name, month // 12 * 10000 + month % 12 * 100 + 101].append(
                amount or 0
            )

    spans_df = literal_table(
        spark, rows, "name string, first_month int, last_month int, amount int"
    )
    two_year_calendar = Calendar(date(2024, 1, 1), date(2025, 12, 31))
    sums_df = periods.sum_over_spans(
        spans_df, ["name"], {"sum": F.col("amount")}, two_year_calendar
    )
    assert_same_rows(
        sums_df,
        [(*key, len(amounts), sum(amounts)) for key, amounts in amounts_by_key.items()],
    )


def test_month_gaps_are_filled_and_year_to_date_resets(spark):
    rows = [("a", 20241101, 5), ("a", 20250201, 2), ("b", 20250101, None)]
    filled_df = periods.fill_month_gaps(
        literal_table(spark, rows, "name string, id_data int, sold int"), ["name"]
    )
    assert to_sorted_tuples(
        filled_df.select(
            "*",
            periods.year_to_date("sold", "name"),
            periods.period_growth("sold", "name"),
        )
    ) == [
        ("a", 20241101, 5, 5, None),
        ("a", 20241201, 0, 5, -1.0),
        ("a", 20250101, 0, 0, None),
        ("a", 20250201, 2, 2, None),
        ("b", 20250101, 0, 0, None),
    ]


def test_connected_components_on_chain_star_and_random_graphs(spark, draw):
    chain = draw.sample(range(400), 400)
    edges = [*pairwise(chain), *[(999, leaf) for leaf in range(500, 700)]]
    edges += [draw.sample(range(1000, 1300), 2) for _ in range(200)]
    components = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))

    edges_df = literal_table(
        spark, [(max(edge), min(edge)) for edge in edges], "node int, root int"
    )
    expected = [
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    ]
    assert_same_rows(connected_components(edges_df), expected)


def test_shared_value_links_each_node_only_to_the_minimum_id(spark):
    nodes_df = spark.range(1000).withColumn(
        "phone", F.when(F.col("id") < 900, "shared")
    )
    assert_same_rows(
        link_by_shared_value(nodes_df, "id", "phone"),
        [(node, 0) for node in range(1, 900)],
    )


def test_one_edit_pairs_match_brute_force_comparison(spark, draw):
    long_text = "".join(draw.choices("abc", k=300))
    texts = {
        "".join(draw.choices("ab\N{GRINNING FACE}", k=draw.randrange(8)))
        for _ in range(400)
    }
    texts |= {
        long_text,
        long_text[1:],
        long_text[:-1],
        long_text[:100] + "x" + long_text[101:],
        long_text[:200] + "xx" + long_text[200:],
    }
    pairs_df = find_one_edit_pairs(
        literal_table(spark, [(text,) for text in texts], "text string"), "text"
    )
    expected = [
        pair for pair in combinations(sorted(texts), 2) if is_one_edit_apart(*pair)
    ]
    assert_same_rows(pairs_df.select("a.text", "b.text"), expected)


def test_null_keys_match_in_a_null_safe_join_but_not_in_a_lookup(spark):
    fact_df = literal_table(spark, [("a",), ("b",), (None,)], "name string")
    dim_df = literal_table(spark, [("a", 1), (None, 0)], "name string, id int")
    assert to_sorted_tuples(join_null_safe(fact_df, dim_df, ["name"], "left")) == [
        (None, 0),
        ("a", 1),
        ("b", None),
    ]
    joined_df = join_dimension_lookup(fact_df, "name", dim_df, match="name", take="id")
    assert to_sorted_tuples(joined_df) == [(None, None), ("a", 1), ("b", None)]


def test_scalar_bound_from_empty_table_filters_out_all_rows(spark):
    assert join_scalar_bound(spark.range(9), "id", spark.range(4)).count() == 4
    assert join_scalar_bound(spark.range(9), "id", spark.range(0)).count() == 0


def test_deduplication_keeps_all_columns_of_the_latest_row(spark):
    rows = [(1, None, "old"), (1, 2, None), (1, 1, "mid"), (2, None, "only")]
    versions_df = literal_table(spark, rows, "key int, version int, text string")
    assert to_sorted_tuples(dedupe_by_key(versions_df, ["key"], ["version"])) == [
        (1, 2, None),
        (2, None, "only"),
    ]


def test_adding_load_timestamp_is_idempotent(spark):
    df = literal_table(
        spark, [(None,), (datetime(2030, 1, 1),)], "received_at timestamp_ntz"
    )
    timestamped_df = columns.stamp_load_time(df, datetime(2025, 7, 1, 3))
    assert to_sorted_tuples(timestamped_df.select("loaded_at")) == [
        (datetime(2025, 7, 1, 3),),
        (datetime(2030, 1, 1),),
    ]
    assert to_sorted_tuples(
        columns.stamp_load_time(timestamped_df, datetime(2026, 1, 1))
    ) == to_sorted_tuples(timestamped_df)


def test_foreign_key_audit_weights_orphans_by_row_count(spark):
    fact_df = literal_table(
        spark, [(1, 2), (7, 3), (7, 1), (9, 1), (None, 5)], "fk int, rows int"
    )
    report_df = audits.audit_foreign_keys(
        {"some": (fact_df, "fk"), "none": (fact_df.limit(0), "fk")},
        spark.range(3),
        "id",
    )
    assert to_sorted_tuples(report_df) == [
        ("none", 0, 0, 0, 0, None, None),
        ("some", 12, 5, 5, 2, 7, 9),
    ]


def test_finds_hot_keys_when_cardinality_exceeds_sketch_capacity(spark):
    hot_key = (
        F.when(F.col("id") % 3 == 0, -1)
        .when(F.col("id") % 90 == 1, -2)
        .when(F.col("id") % 300 == 2, -3)
    )
    skewed_df = spark.range(300_000, numPartitions=24).select(
        hot_key.otherwise(F.col("id")).alias("key"), "id"
    )
    assert find_hot_keys(skewed_df, "key", "id") == [[-1, -2], []]
