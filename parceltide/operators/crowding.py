"""Skew handling for order ids with enough rows to cause a join explosion."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parceltide.functions.expressions import all_not_null_sql, aliased_columns
from parceltide.operators.broadcast import broadcast_collected, collect_if_small
from parceltide.operators.events import union_all
from parceltide.operators.joins import lookup

# Maximum number of pairs that one order id may produce in a regular join.
MAX_JOINED_PAIRS = 10_000


@dataclass(frozen=True)
class SkewedKeys:
    """Hashes of the order ids that would produce too many join pairs, or ``None`` if there are none.

    Keys detected on two tables remain valid for any subsets of them, so they can be reused across joins.
    """

    hashes: DataFrame | None

    def among(self, *dfs: DataFrame) -> list[DataFrame]:
        """Filter each DataFrame to rows with a skewed order id. ``hashes`` must not be ``None``."""
        return [self._filter(df, "left_semi") for df in dfs]

    def others(self, *dfs: DataFrame) -> list[DataFrame]:
        """Filter each DataFrame to rows with a non-skewed or null order id."""
        return [
            df if self.hashes is None else self._filter(df, "left_anti") for df in dfs
        ]

    def _filter(self, df: DataFrame, how: str) -> DataFrame:
        return df.join(self.hashes, F.expr("xxhash64(order_id) = _hash"), how)


def find_skewed_keys(
    left: DataFrame, right: DataFrame, max_pairs: int | None = None
) -> SkewedKeys:
    """Find skewed order ids by eagerly counting both sides. Only the id's hash and two counts are shuffled."""
    max_pairs = MAX_JOINED_PAIRS if max_pairs is None else max_pairs
    hashed_sides = (
        df.filter(all_not_null_sql("order_id")).selectExpr(
            "xxhash64(order_id) AS _hash", f"{is_left} AS is_left"
        )
        for df, is_left in ((left, True), (right, False))
    )
    skewed_hashes = (
        union_all(hashed_sides)
        .groupBy("_hash")
        .agg(
            *aliased_columns(lefts="count_if(is_left)", rights="count_if(NOT is_left)")
        )
        .filter(f"greatest(lefts, 1D) * greatest(rights, 1D) > {max_pairs}")
        .select("_hash")
    )
    collected = collect_if_small(skewed_hashes)
    return SkewedKeys(
        None
        if collected is not None and not collected.num_rows
        else broadcast_collected(skewed_hashes, collected)
    )


def join_less_than(
    left: DataFrame, left_sql: str, right: DataFrame, right_sql: str
) -> DataFrame:
    """Join on ``order_id`` and ``left_sql < right_sql`` without generating non-matching pairs.

    Both expressions must be integers. Rows that cannot match the other side's minimum or maximum
    are pruned first. Two different integers share a binary prefix up to their most significant
    differing bit, which is 0 in the smaller and 1 in the larger. Each row is exploded into its
    candidate prefixes, so an equi-join on the prefix produces every matching pair exactly once.
    """
    left_values = left.selectExpr("*", f"{left_sql} AS _low")
    right_values = right.selectExpr("*", f"{right_sql} AS _high")
    bounds = (
        union_all(
            [
                left_values.select("order_id", "_low"),
                right_values.select("order_id", "_high"),
            ]
        )
        .groupBy("order_id")
        .agg(
            *aliased_columns(
                _floor="min(_low)",
                _ceiling="IF(max(_high) > max(_low), max(_low) + 1, max(_high))",
            )
        )
        .filter("_floor < _ceiling")
    )

    def explode_prefixes(
        df: DataFrame, value_column: str, can_match: str, bit: int
    ) -> DataFrame:
        bit_positions = f"filter(sequence(0, length(bin(_ceiling - _floor)) - 1), level -> getbit(_offset, level) = {bit})"
        return (
            lookup(df, bounds, ["order_id"], "inner")
            .filter(can_match)
            .selectExpr("*", f"least({value_column}, _ceiling) - _floor AS _offset")
            .selectExpr("*", f"explode({bit_positions}) AS _level")
            .selectExpr(
                *df.drop(value_column).columns,
                "shiftleft(shiftright(_offset, _level) | 1, _level) AS _place",
            )
        )

    pairs = explode_prefixes(left_values, "_low", "_low < _ceiling", 0).join(
        explode_prefixes(right_values, "_high", "_high > _floor", 1),
        ["order_id", "_place"],
    )
    return pairs.drop("_place")
