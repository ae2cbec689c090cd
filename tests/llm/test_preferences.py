"""Test preference formatting against hand-computed rows and a Python reference. All chat turns are synthetic."""

import random
from collections import defaultdict
from itertools import takewhile

import pytest
from pyspark.sql import functions as F

from ledgerloom.llm.preferences import ChatTemplate, format_preferences
from ledgerloom.sources.tables import literal_table
from tests.llm.support import get_physical_plan

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
SHORT_TEMPLATE = ChatTemplate("<", ">", ";", trained_roles=("a",), missing_role="?")


def run_format_preferences(spark, chosen, rejected, *options):
    conflicting_columns = {name: F.lit("x") for name in ("prompt", "side", "place")}
    input_dfs = (
        literal_table(spark, rows, TURNS_SCHEMA).withColumns(conflicting_columns)
        for rows in (chosen, rejected)
    )
    return format_preferences(*input_dfs, *options)


def test_prompt_is_common_prefix_and_loss_mask_covers_only_responses(spark):
    chosen = [
        (1, 0, "user", "Hi 😀"),
        (1, 1, "assistant", "Olá"),
        (1, 2, "user", "Bye"),
        (1, 3, "assistant", "Bye"),
    ]
    pairs = run_format_preferences(
        spark, chosen, [chosen[0], (1, 1, "assistant", "No"), chosen[2]]
    )
    [row] = pairs.collect()
    assert row[:4] == (1, 0, 1, "<|im_start|>user\nHi 😀<|im_end|>\n")
    assert (
        row.rejected
        == "<|im_start|>assistant\nNo<|im_end|>\n<|im_start|>user\nBye<|im_end|>\n"
    )
    assert row.rejected_mask == [(22, 35)]
    assert [row.chosen[start:end] for start, end in row.chosen_mask] == [
        "Olá<|im_end|>\n",
        "Bye<|im_end|>\n",
    ]
    assert not any(
        operator in get_physical_plan(pairs)
        for operator in ("Python", "Arrow", "Pandas", "Cartesian")
    )


def test_format_preferences_handles_edge_cases(spark):
    long_text = "é" * 300_000
    shared_turns = [
        (1, 0, "u", "same"),
        (2, 0, "u", "q"),
        (None, None, None, None),
        (5, 0, "u", long_text),
    ]
    chosen = [
        *shared_turns,
        shared_turns[1],
        (2, 1, "a", ";<a>"),
        (3, 0, "a", "z"),
        (3, 0, "a", "y"),
        (None, -1, "a", ""),
    ]
    rows = run_format_preferences(
        spark,
        chosen,
        [*shared_turns, (4, 0, "u", "alone"), (5, 1, "a", long_text)],
        SHORT_TEMPLATE,
    ).collect()
    assert {row.conv_id: row[2:] for row in rows} == {
        1: (1, "<u>same;", "", "", [], []),
        2: (1, "<u>q;", "<a>;<a>;", "", [(3, 8)], []),
        3: (0, "", "<a>y;<a>z;", "", [(3, 5), (8, 10)], []),
        4: (0, "", "", "<u>alone;", [], []),
        5: (1, f"<u>{long_text};", "", f"<a>{long_text};", [], [(3, 300_004)]),
        None: (1, "<?>;", "<a>;", "", [(3, 4)], []),
    }
    assert run_format_preferences(spark, [], []).isEmpty()


@pytest.mark.parametrize("turns_per_row", [3, 1024])
def test_concatenated_parts_match_python_reference(spark, turns_per_row):
    rng = random.Random(0)
    sides = ([], [])
    expected = {}

    def generate_turns(max_turns):
        return [
            (rng.choice("ua"), rng.choice(["x", "yy"]))
            for _ in range(rng.randint(1, max_turns))
        ]

    for conv_id in [None, *range(60)]:
        prefix = generate_turns(300 if conv_id == 0 else 6)
        pair = [prefix + generate_turns(9), prefix + generate_turns(9)]
        num_shared = len(
            list(takewhile(lambda turn_pair: turn_pair[0] == turn_pair[1], zip(*pair)))
        )
        suffixes = [side[num_shared:] for side in pair]
        texts = [
            "".join(f"<{role}>{text};" for role, text in turns)
            for turns in (pair[0][:num_shared], *suffixes)
        ]
        expected[conv_id] = texts + [
            "".join(f"{text};" for role, text in suffix if role == "a")
            for suffix in suffixes
        ]
        for rows, side in zip(sides, pair):
            rows += rng.sample(
                [
                    (conv_id, turn_number, *turn)
                    for turn_number, turn in enumerate(side)
                ],
                len(side),
            )

    actual = defaultdict(lambda: [""] * 5)
    for row in (
        run_format_preferences(spark, *sides, SHORT_TEMPLATE, turns_per_row)
        .orderBy("part")
        .collect()
    ):
        masked = [
            "".join(row[side][slice(*span)] for span in row[f"{side}_mask"])
            for side in ("chosen", "rejected")
        ]
        for index, text in enumerate([row.prompt, row.chosen, row.rejected, *masked]):
            actual[row.conv_id][index] += text
    assert actual == expected


def test_parts_are_split_by_turn_position_not_turn_number(spark):
    chosen = [(1, None, "u", f"{position:02}") for position in range(10)] + [
        (2, 10**12, "u", "q"),
        (2, 10**15, "a", "x"),
    ]
    rejected = [
        (1, 5_000 * position, "u", f"{position:02}") for position in range(5)
    ] + [(2, 0, "u", "q")]
    rows = sorted(
        run_format_preferences(spark, chosen, rejected, SHORT_TEMPLATE, 4).collect()
    )
    assert [row[:3] for row in rows] == [(1, 0, 4), (1, 1, 1), (1, 2, 0), (2, 0, 1)]
