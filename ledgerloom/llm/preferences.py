"""Formatting of chosen/rejected conversation pairs for preference training, using only native Spark expressions."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.joins import join_null_safe
from ledgerloom.operators.keys import add_sequential_key
from ledgerloom.storage.scratch import materialize

_SIDES = ("chosen", "rejected")


@dataclass(frozen=True)
class ChatTemplate:
    """A turn is rendered as `before_role`, its role, `after_role`, its text and `after_text`. The default is ChatML."""

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    after_text: str = "<|im_end|>\n"
    trained_roles: Sequence[str] = ("assistant",)
    missing_role: str = "unknown"


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_row: int = 1024,
) -> DataFrame:
    """Pair two tables of turns (conv_id, turn, role, text) by `conv_id`, and render a prompt and two completions.

    `prompt` is the longest common prefix of turns, compared by role and text, and `prompt_turns` is its turn
    count. `chosen` and `rejected` hold the remaining turns. `chosen_mask` and `rejected_mask` are the loss mask
    spans (`start`, `end`; zero-based code points, end exclusive), covering the text and `after_text` of each
    turn with a trained role. Spans are computed from lengths, so template markers in a text cannot inject one.

    Each pair produces one row with `part` 0. Turns beyond the first `turns_per_row` go into additional parts,
    each continuing the text of the previous one, so that no conversation is too large for a task.

    Identical sides give empty completions, and a missing side gives an empty prompt and completion. Rows are
    deduplicated. Turns are ordered by number (nulls first), then role and text. Null text is treated as empty,
    a null role becomes `missing_role`, and null ids form one pair. Other columns are ignored.
    """
    turns = _prepare_turns(chosen, "chosen", template).union(
        _prepare_turns(rejected, "rejected", template)
    )
    turn_counts = turns.groupBy("conv_id", "side").count()
    long_conv_ids = materialize(
        turn_counts.filter(F.col("count") > turns_per_row).select("conv_id"),
        "long-conversations",
    )
    pairs = _with_common_prefix(
        join_null_safe(turns, long_conv_ids, ["conv_id"], "anti"),
        F.lit(0).cast("bigint"),
    )
    if not long_conv_ids.isEmpty():
        pairs = pairs.unionByName(
            _with_chunked_common_prefix(
                join_null_safe(turns, long_conv_ids, ["conv_id"], "semi"), turns_per_row
            )
        )
    split_pairs = pairs.withColumns(
        {
            "prompt": F.slice("chosen", 1, F.col("prompt_turns")),
            **{
                side: F.slice(side, F.col("prompt_turns") + 1, F.size(side))
                for side in _SIDES
            },
        }
    )
    return split_pairs.select(
        "conv_id",
        "part",
        "prompt_turns",
        *(_render_turns(name, template).alias(name) for name in ("prompt", *_SIDES)),
        *(_mask(side, template).alias(f"{side}_mask") for side in _SIDES),
    )


def _prepare_turns(
    conversations: DataFrame, side: str, template: ChatTemplate
) -> DataFrame:
    role = F.coalesce(F.col("role").cast("string"), F.lit(template.missing_role))
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    turn = F.struct(
        F.col("turn").cast("bigint").alias("number"),
        role.alias("role"),
        text.alias("text"),
    )
    return conversations.select(
        "conv_id", F.lit(side).alias("side"), turn.alias("turn")
    )


def _with_common_prefix(turns: DataFrame, part: Column) -> DataFrame:
    """Collect both sides' sorted turns for each part of a pair, with the common prefix length as `prompt_turns`."""
    turn_arrays = [
        F.sort_array(F.collect_set(F.when(F.col("side") == side, F.col("turn")))).alias(
            side
        )
        for side in _SIDES
    ]
    matches = F.zip_with(
        *_SIDES,
        lambda a, b: F.equal_null(a["role"], b["role"])
        & F.equal_null(a["text"], b["text"]),
    )
    prefix_length = (
        F.array_position(F.array_append(matches, False), False).cast("int") - 1
    )
    return (
        turns.groupBy("conv_id", part.alias("part"))
        .agg(*turn_arrays)
        .withColumn("prompt_turns", prefix_length)
    )


def _with_chunked_common_prefix(turns: DataFrame, turns_per_row: int) -> DataFrame:
    """Apply `_with_common_prefix` to long conversations in chunks. The prefix ends in the first part that differs."""
    side_keys = ["conv_id", "side"]
    numbered = add_sequential_key(turns.distinct(), "place", [*side_keys, "turn"])
    with_offsets = join_null_safe(
        numbered,
        numbered.groupBy(*side_keys).agg(F.min("place").alias("first")),
        side_keys,
    )
    parts = materialize(
        _with_common_prefix(
            with_offsets, F.expr(f"(place - first) DIV {turns_per_row}")
        ),
        "parts",
    )
    mismatched_parts = parts.filter(
        F.col("prompt_turns") < F.greatest(*map(F.size, _SIDES))
    )
    first_mismatches = mismatched_parts.groupBy("conv_id").agg(
        F.min("part").alias("fork")
    )
    prefix_length = F.when(F.col("part") > F.col("fork"), 0).otherwise(
        F.col("prompt_turns")
    )
    return (
        join_null_safe(parts, first_mismatches, ["conv_id"], "left")
        .withColumn("prompt_turns", prefix_length)
        .drop("fork")
    )


def _render_turns(turns_col: str, template: ChatTemplate) -> Column:
    prefix, separator, suffix = map(
        F.lit, (template.before_role, template.after_role, template.after_text)
    )
    texts = F.transform(
        turns_col,
        lambda turn: F.concat(prefix, turn["role"], separator, turn["text"], suffix),
    )
    return F.array_join(texts, "")


def _mask(turns_col: str, template: ChatTemplate) -> Column:
    def add_turn(acc: Column, turn: Column) -> Column:
        start = (
            acc["length"]
            + len(template.before_role)
            + F.length(turn["role"])
            + len(template.after_role)
        )
        end = start + F.length(turn["text"]) + len(template.after_text)
        extended_spans = F.array_append(
            acc["spans"], F.struct(start.alias("start"), end.alias("end"))
        )
        spans = F.when(
            turn["role"].isin(*template.trained_roles), extended_spans
        ).otherwise(acc["spans"])
        return F.struct(end.alias("length"), spans.alias("spans"))

    initial = F.struct(
        F.lit(0).alias("length"),
        F.array().cast("array<struct<start: int, end: int>>").alias("spans"),
    )
    return F.aggregate(turns_col, initial, add_turn)["spans"]
