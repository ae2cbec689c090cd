"""Size-balanced sharding with a k-d tree over metadata columns, using only native Spark expressions.

The tree is built one level at a time. Each node is split along its widest dimension, at the weighted median
if it holds an even number of shards, and otherwise in proportion to the shards in each child. Medians are
exact and need no sort: every pass sums the weights in a histogram and narrows to the bin that holds the
median. Only one summary row per node is collected to the driver.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    FractionalType,
    IntegralType,
    TimestampNTZType,
    TimestampType,
)

from ledgerloom.operators.joins import find_hot_keys, join_dimension_lookup
from ledgerloom.operators.keys import add_sequential_key
from ledgerloom.storage.scratch import materialize

_BINS = 256

# A row's position along a dimension is its coordinate followed by a tie-breaker, which lets a split separate
# rows that share a value. The tie-breaker's low bits distinguish rows within an oversized group.
_POSITION_TYPE = "decimal(38,0)"
_TIE_BITS, _ROW_BITS = 60, 28


@dataclass(frozen=True)
class _Node:
    """A k-d tree node covering `shards` consecutive shards from `first`. Its lower child gets half, rounded down."""

    first: int
    shards: int

    def sides(self) -> list["_Node"]:
        half = self.shards // 2
        return [_Node(self.first, half), _Node(self.first + half, self.shards - half)]


def kd_shards(
    df: DataFrame,
    dimensions: Sequence[str],
    weight: str,
    key: str,
    target_bytes: int | None = None,
    shards: int | None = None,
    together: str | None = None,
    slack: float = 0.02,
) -> DataFrame:
    """Add `shard` and `slot`, the zero-based row number within the shard ordered by `key`.

    Nodes are split until their total `weight` is down to `target_bytes`. Alternatively, pass `shards` to target
    an equal fraction of the total. Dimension widths are normalised by those of the whole table. Numbers (to six
    decimals), dates and timestamps keep their order, with null as 0. Other `dimensions` are categorical and
    ordered by hash, with null as a category.

    Rows with the same `together` value are co-located in one shard, using the group's minimum point. A group
    may be split if its weight exceeds both the maximum row weight and `slack` times the target. Shards deviate
    from the target by at most about that threshold, so a shard next to a very large row may be empty.

    Null and negative weights count as 0. Duplicate rows each get a slot, and other columns pass through.
    """
    if (
        (target_bytes is None) == (shards is None)
        or (target_bytes or shards or 0) < 1
        or not dimensions
    ):
        raise ValueError(
            "give at least one dimension, and either a positive target_bytes or a positive shard count"
        )
    df = df.drop("shard", "slot")
    point = F.array(
        *(_coordinate(df[name], df.schema[name].dataType) for name in dimensions)
    )
    rows = df.select(
        F.struct("*").alias("row"),
        df[key].alias("key"),
        F.greatest(df[weight].cast("bigint"), F.lit(0)).alias("weight"),
        F.xxhash64(df[together or key]).alias("group"),
        F.xxhash64(df[key], point).alias("identity"),
        F.monotonically_increasing_id().alias("serial"),
        point.alias("point"),
    )
    rows = materialize(rows, "rows")
    total_weight, max_weight = (
        rows.agg(F.sum("weight"), F.max("weight")).fillna(0).first()
    )
    shards = shards or max(-(-total_weight // target_bytes), 1)
    rows = materialize(
        _with_group_positions(rows, max(max_weight, slack * total_weight / shards)),
        "positions",
    )

    levels, nodes, root_widths = [], [_Node(0, shards)], None
    while nodes := [node for node in nodes if node.shards > 1]:
        assigned = rows.withColumn("node", _traverse_splits(levels))
        boxes = _collect_bounding_boxes(assigned, len(dimensions))
        if not boxes:
            break
        root_widths = root_widths or [
            max(high - low, 1) for low, high in zip(boxes[0].lows, boxes[0].highs)
        ]
        brackets = {
            node: _initial_bracket(node, boxes[node.first], root_widths)
            for node in nodes
            if node.first in boxes
        }
        levels.append(_weighted_medians(assigned, brackets))
        nodes = [child for node in brackets for child in node.sides()]
    return _with_slots(
        rows.select("row", "key", "serial", _traverse_splits(levels).alias("shard"))
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the result of `kd_shards` to a new directory as Parquet, partitioned by `shard` and sorted by `slot`."""
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path, mode="errorifexists")


def _coordinate(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, IntegralType):
        coordinate = value.cast("bigint")
    elif isinstance(data_type, FractionalType):
        coordinate = (value.cast("double") * 1e6).try_cast("bigint")
    elif isinstance(data_type, (DateType, TimestampType, TimestampNTZType)):
        coordinate = F.unix_seconds(value.cast("timestamp"))
    else:
        coordinate = F.hash(value).cast("bigint")
    return F.coalesce(coordinate, F.lit(0))


def _with_group_positions(df: DataFrame, max_group_weight: float) -> DataFrame:
    """Give each row its group's `point` and a tie-breaker, which varies only within groups over `max_group_weight`."""
    summary = F.struct(
        F.min("point").alias("point"),
        (F.sum("weight") > max_group_weight).alias("is_heavy"),
    )
    groups = (
        df.groupBy("group")
        .agg(summary.alias("summary"), F.count("*").alias("rows"))
        .filter("rows > 1")
    )
    hot_groups, hot_identities = find_hot_keys(df, "group", "identity")
    joined = join_dimension_lookup(
        df, "group", groups, "group", "summary", hot_groups, spread_by=["serial"]
    )
    row_hash = F.xxhash64(
        "identity", F.when(F.col("identity").isin(hot_identities), F.col("serial"))
    )
    salt = F.when(
        F.col("summary.is_heavy"), F.shiftrightunsigned(row_hash, 64 - _ROW_BITS)
    )
    tie_breaker = F.shiftrightunsigned("group", 64 - _TIE_BITS).bitwiseXOR(
        salt.otherwise(0)
    )
    positioned = joined.withColumns(
        {"point": F.coalesce("summary.point", "point"), "tie": tie_breaker}
    )
    return positioned.drop("group", "identity", "summary")


def _position(dimension: Column) -> Column:
    return (
        F.get("point", dimension).cast("decimal(19,0)") * (1 << _TIE_BITS)
        + F.col("tie")
    ).cast(_POSITION_TYPE)


def _to_node_list(values: dict[int, object]) -> list:
    return [values.get(node) for node in range(max(values, default=-1) + 1)]


def _nested_literal(value: object, schema: str) -> Column:
    """Encode a nested value of any size as a single JSON literal to keep the query plan small."""
    return F.from_json(F.lit(json.dumps(value)), schema)


def _traverse_splits(levels: Sequence[dict[int, dict]]) -> Column:
    """Route each row through the splits in `levels` and return the first shard id of the node it reaches."""

    def descend(node: Column, splits: Column) -> Column:
        split = F.get(splits, node)
        return F.when(
            _position(split["dimension"]) >= split["position"], split["upper"]
        ).otherwise(node)

    schema = (
        f"array<array<struct<dimension: int, position: {_POSITION_TYPE}, upper: int>>>"
    )
    return F.aggregate(
        _nested_literal([_to_node_list(splits) for splits in levels], schema),
        F.lit(0),
        descend,
    )


def _collect_bounding_boxes(df: DataFrame, num_dimensions: int) -> dict[int, Row]:
    lows, highs = (
        F.array(*(agg_fn(F.get("point", axis)) for axis in range(num_dimensions)))
        for agg_fn in (F.min, F.max)
    )
    boxes = df.groupBy("node").agg(
        F.sum("weight").alias("weight"), lows.alias("lows"), highs.alias("highs")
    )
    return {box.node: box for box in boxes.collect()}


def _initial_bracket(node: _Node, box: Row, root_widths: Sequence[int]) -> dict:
    """Return a node's widest dimension, its position range, and the target weight below the split (`wanted`)."""
    widths = [
        (high - low) / root_width
        for low, high, root_width in zip(box.lows, box.highs, root_widths)
    ]
    widest = widths.index(max(widths))
    return {
        "dimension": widest,
        "low": box.lows[widest] << _TIE_BITS,
        "high": (box.highs[widest] + 1 << _TIE_BITS) - 1,
        "wanted": box.weight * (node.shards // 2) // node.shards,
    }


def _weighted_medians(df: DataFrame, brackets: dict[_Node, dict]) -> dict[int, dict]:
    """Narrow all brackets together to one position each, then split on the side closer to the target weight."""
    upper_children = {node.first: node.sides()[1].first for node in brackets}
    pending = {node.first: bracket for node, bracket in brackets.items()}
    splits = {}
    while pending:
        for median_bin in _median_bins(df, pending).collect():
            dimension = pending.pop(median_bin.node)["dimension"]
            low = int(median_bin.low)
            high = int(median_bin.high)
            if low < high:
                pending[median_bin.node] = {
                    "dimension": dimension,
                    "low": low,
                    "high": high,
                    "wanted": median_bin.wanted,
                }
            else:
                position = low + (2 * median_bin.wanted > median_bin.weight)
                splits[median_bin.node] = {
                    "dimension": dimension,
                    "position": position,
                    "upper": upper_children[median_bin.node],
                }
    return splits


def _median_bins(df: DataFrame, brackets: dict[int, dict]) -> DataFrame:
    """Return the first histogram bin in each bracket where the cumulative weight reaches the target."""
    bin_specs = {
        node: {**bounds, "step": (bounds["high"] - bounds["low"]) // _BINS + 1}
        for node, bounds in brackets.items()
    }
    schema = f"array<struct<dimension: int, low: {_POSITION_TYPE}, high: {_POSITION_TYPE}, step: {_POSITION_TYPE}, wanted: bigint>>"
    bracket = F.get(_nested_literal(_to_node_list(bin_specs), schema), "node")
    positioned = df.withColumn("bracket", bracket).withColumn(
        "position", _position(F.col("bracket.dimension"))
    )
    histogram = (
        positioned.filter("position BETWEEN bracket.low AND bracket.high")
        .groupBy(
            "node",
            "bracket.wanted",
            F.expr("(position - bracket.low) DIV bracket.step").alias("bin"),
        )
        .agg(
            F.sum("weight").alias("weight"),
            F.min("position").alias("low"),
            F.max("position").alias("high"),
        )
    )
    cumulative_weight = F.sum("weight").over(Window.partitionBy("node").orderBy("bin"))
    candidate_bins = histogram.withColumn(
        "wanted", F.col("wanted") - cumulative_weight + F.col("weight")
    ).filter("wanted <= weight")
    first_bin = F.min(F.struct("bin", "low", "high", "weight", "wanted"))
    return (
        candidate_bins.groupBy("node")
        .agg(first_bin.alias("first"))
        .select("node", "first.*")
    )


def _with_slots(df: DataFrame) -> DataFrame:
    numbered = add_sequential_key(df, "number", ["shard", "key", "serial"])
    shard_offsets = dict(numbered.groupBy("shard").agg(F.min("number")).collect())
    slot = F.col("number") - F.get(
        _nested_literal(_to_node_list(shard_offsets), "array<bigint>"), "shard"
    )
    return numbered.select("row.*", "shard", slot.alias("slot"))
