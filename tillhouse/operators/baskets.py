"""Exact item co-occurrence counts for baskets of any size.

The number of pairs in a basket is quadratic in its size, so there are two strategies:

* The largest baskets ("giant" baskets) are never fully expanded into pairs. Each is assigned one bit in a
  per-item bitmask. The number of giant baskets containing an itemset is the bit count of its masks' AND.
* All other baskets are hashed into tiles of about ``tile_size`` items, usually just one. The self-join
  runs per pair of tiles, which bounds the work per join key and distributes it across tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tillhouse.operators.frames import get_shuffle_partitions, union_all
from tillhouse.operators.lookup import lookup
from tillhouse.sources.scratch import materialize

TILE_SIZE = 500
MASK_BITS = 63


class Baskets:
    """Market basket analysis over rows with ``basket`` and ``item`` columns. Duplicate rows count once.

    ``members`` has one row per basket and item. ``in_giants`` has the rows of the giant baskets, with
    each basket identified by its bit position in the ``giant`` column.
    """

    def __init__(
        self, rows: DataFrame, tile_size: int = TILE_SIZE, max_giants: int = MASK_BITS
    ):
        self.tile_size = tile_size
        self.members = materialize(rows.select("basket", "item").distinct(), "members")
        large_baskets = materialize(
            self._tile_counts(self.members, ["basket"]), "large-baskets"
        )
        giant_ids = [
            row.basket
            for row in large_baskets.orderBy(F.desc("tiles"), "basket").head(
                min(max_giants, MASK_BITS)
            )
        ]
        self.has_giants = bool(giant_ids)

        is_giant = F.col("basket").isin(giant_ids)
        bit_index = (F.array_position(F.lit(giant_ids), F.col("basket")) - 1).cast(
            "int"
        )
        self.in_giants = self.members.filter(is_giant).select(
            bit_index.alias("giant"), "item"
        )
        self._outside_giants = lookup(
            self.members.filter(~is_giant), large_baskets, ["basket"]
        )
        masks = self.in_giants.groupBy("item").agg(
            F.bit_or(F.expr("shiftleft(1L, giant)")).alias("mask")
        )
        self._masks = materialize(masks, "masks") if giant_ids else masks

    def count(self) -> int:
        """Return the number of distinct baskets."""
        return self.members.select("basket").distinct().count()

    def frequent_sets(self, min_baskets: int, max_size: int) -> list[DataFrame]:
        """Return the itemsets found in at least ``min_baskets`` baskets, one DataFrame per size from 1.

        Each has the sorted ``items`` and their support count, ``baskets``. Internally, an itemset is a
        ``prefix`` plus a last ``item``. As in Apriori, two frequent itemsets with the same prefix form a
        candidate of the next size, so infrequent itemsets are never extended.
        """
        is_frequent = F.col("baskets") >= min_baskets
        empty_prefix = F.array().cast(ArrayType(self.members.schema["item"].dataType))
        frequent_items = (
            self.members.groupBy("item")
            .agg(F.count("*").alias("baskets"))
            .filter(is_frequent)
        )
        if self.has_giants:
            frequent_items = frequent_items.join(self._masks, "item", "left")

        levels = [
            materialize(frequent_items.withColumn("prefix", empty_prefix), "sets")
        ]
        occurrences = self._outside_giants.withColumn("prefix", empty_prefix)
        for size in range(2, max_size + 1):
            occurrences = lookup(
                occurrences,
                levels[-1].select("prefix", "item"),
                ["prefix", "item"],
                "left_semi",
            )
            if size > 2:
                occurrences = materialize(occurrences, "occurrences")
            pairs = _pairs(occurrences, ["basket", "prefix"])
            counts = self._count_pairs(pairs, levels[-1], min_baskets)
            levels.append(
                materialize(_pairs_to_itemsets(counts.filter(is_frequent)), "sets")
            )
            occurrences = _pairs_to_itemsets(pairs)
        return [
            itemsets.select(
                F.array_append("prefix", F.col("item")).alias("items"), "baskets"
            )
            for itemsets in levels
        ]

    def pairs_outside_giants(self) -> DataFrame:
        """Count the ``baskets`` containing each pair ``item`` < ``other``, excluding giant baskets."""
        return (
            _pairs(self._outside_giants, ["basket"])
            .groupBy("item", "other")
            .agg(F.count("*").alias("baskets"))
        )

    def degrees(self, pairs: DataFrame) -> DataFrame:
        """Return the degree (``neighbours``) and weighted degree (``strength``) of each co-occurring item.

        Strength counts each neighbour once per shared basket. ``pairs`` is the result of
        :meth:`pairs_outside_giants`; this method adds the contribution of the giant baskets.
        """
        partial_degrees = []
        is_new_neighbour = F.lit(True)
        if self.has_giants:
            partial_degrees.append(
                lookup(self._masks, self._degrees_by_mask(), ["mask"]).drop("mask")
            )
            pairs = _with_shared_mask(pairs, self._masks, [])
            is_new_neighbour = F.col("mask") == 0
        partial_degrees.append(
            pairs.select(
                F.explode(F.array("item", "other")).alias("item"),
                is_new_neighbour.cast("int").alias("neighbours"),
                F.col("baskets").alias("strength"),
            )
        )
        return (
            union_all(partial_degrees)
            .groupBy("item")
            .agg(*(F.sum(name).alias(name) for name in ("neighbours", "strength")))
        )

    def _count_pairs(
        self, pairs: DataFrame, itemsets: DataFrame, min_baskets: int
    ) -> DataFrame:
        """Count each candidate's support: its rows in ``pairs`` plus the giant baskets containing both itemsets."""
        candidates = pairs.select("prefix", "item", "other", F.lit(1).alias("baskets"))
        if self.has_giants:
            # A pair that occurs only in giant baskets cannot be frequent unless both itemsets are in enough of them.
            giant_pairs = self._pairs_in_giants(
                itemsets.filter(F.bit_count("mask") >= min_baskets),
                ["prefix"],
                min_baskets,
            )
            candidates = candidates.unionByName(
                giant_pairs.withColumn("baskets", F.lit(0))
            )
        counts = candidates.groupBy("prefix", "item", "other").agg(
            F.sum("baskets").alias("baskets")
        )
        if not self.has_giants:
            return counts
        masks = itemsets.filter(F.col("mask") != 0).select("prefix", "item", "mask")
        counts_with_mask = _with_shared_mask(counts, masks, ["prefix"])
        return counts_with_mask.withColumn(
            "baskets", F.col("baskets") + F.bit_count("mask")
        )

    def _degrees_by_mask(self) -> DataFrame:
        """Compute degrees within giant baskets per mask, since items with the same mask have the same degrees."""
        mask_counts = materialize(
            self._masks.groupBy("mask").agg(F.count("*").alias("size")), "classes"
        )
        overlapping = self._pairs_in_giants(
            mask_counts.select("mask", F.col("mask").alias("item")), [], shared=1
        )
        self_pairs = mask_counts.select("mask", F.col("mask").alias("other"))
        mask_pairs = overlapping.select(
            explode_symmetric_pairs("item", "other").alias("mask", "other")
        ).unionByName(self_pairs)

        # Both sums include the item itself, so subtract its contribution.
        cooccurrences = F.col("size") * F.bit_count(
            F.col("mask").bitwiseAND(F.col("other"))
        )
        degrees = (
            lookup(
                mask_pairs, mask_counts.withColumnRenamed("mask", "other"), ["other"]
            )
            .groupBy("mask")
            .agg(
                (F.sum("size") - 1).alias("neighbours"),
                (F.sum(cooccurrences) - F.bit_count("mask")).alias("strength"),
            )
        )
        return materialize(degrees, "degrees")

    def _pairs_in_giants(
        self, items: DataFrame, extra_keys: list[str], shared: int
    ) -> DataFrame:
        """Return a superset of the pairs of ``items`` that co-occur in at least ``shared`` giant baskets.

        Uses prefix filtering: such a pair must share a basket outside the ``shared - 1`` largest of either item.
        """
        bit_indices = F.sequence(F.lit(0), F.lit(MASK_BITS - 1))
        set_bits = F.filter(
            bit_indices, lambda bit_index: F.bit_get("mask", bit_index) == 1
        )
        members = items.select(
            *extra_keys,
            "item",
            F.explode(F.slice(set_bits, shared, MASK_BITS)).alias("giant"),
        )
        group_cols = [*extra_keys, "giant"]
        tiled_df = lookup(members, self._tile_counts(members, group_cols), group_cols)
        return (
            _pairs(tiled_df, group_cols).select(*extra_keys, "item", "other").distinct()
        )

    def _tile_counts(self, members: DataFrame, group_cols: list[str]) -> DataFrame:
        """Return the groups too large for one tile, with the number of ``tiles`` each needs."""
        num_tiles = F.ceil(F.count("*") / self.tile_size).cast("int")
        return (
            members.groupBy(*group_cols)
            .agg(num_tiles.alias("tiles"))
            .filter(F.col("tiles") > 1)
        )


def explode_symmetric_pairs(left_col: str, right_col: str) -> Column:
    """Explode two columns into two rows: ``(left, right)`` and ``(right, left)``."""
    return F.stack(F.lit(2), left_col, right_col, right_col, left_col)


def _pairs(members: DataFrame, group_cols: list[str]) -> DataFrame:
    """Generate all pairs ``item`` < ``other`` per group. ``tiles`` is the group's tile count; null means one."""
    num_tiles = F.coalesce("tiles", F.lit(1))
    join_keys = [*group_cols, "low_tile", "high_tile"]
    left_df = (
        members.select(
            *group_cols,
            "tiles",
            "item",
            F.pmod(F.hash("item"), num_tiles).alias("tile"),
        )
        .withColumn("partner", F.explode(F.sequence(F.lit(0), num_tiles - 1)))
        .withColumns(
            {
                "low_tile": F.least("tile", "partner"),
                "high_tile": F.greatest("tile", "partner"),
            }
        )
        .repartition(get_shuffle_partitions(members.sparkSession), *join_keys)
    )
    right_df = left_df.select(
        *join_keys, F.col("item").alias("other"), F.col("tile").alias("other_tile")
    )
    # Items in the same tile match in every tile pair that includes it. Keep only the self-pair to avoid duplicates.
    is_canonical = (F.col("low_tile") == F.col("high_tile")) | (
        F.col("tile") != F.col("other_tile")
    )
    pairs = left_df.join(right_df.hint("merge"), join_keys).filter(
        (F.col("item") < F.col("other")) & is_canonical
    )
    return pairs.select(*group_cols, "tiles", "item", "other")


def _pairs_to_itemsets(pairs: DataFrame) -> DataFrame:
    return pairs.withColumns(
        {"prefix": F.array_append("prefix", F.col("item")), "item": F.col("other")}
    ).drop("other")


def _with_shared_mask(
    pairs: DataFrame, masks: DataFrame, extra_keys: list[str]
) -> DataFrame:
    """Add a ``mask`` of the giant baskets that contain both ``item`` and ``other``."""
    other_masks = masks.withColumnsRenamed({"item": "other", "mask": "other_mask"})
    joined_df = lookup(
        lookup(pairs, masks, [*extra_keys, "item"]), other_masks, [*extra_keys, "other"]
    )
    return joined_df.withColumn(
        "mask", F.zeroifnull(F.col("mask").bitwiseAND(F.col("other_mask")))
    ).drop("other_mask")
