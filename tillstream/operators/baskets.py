"""Frequent itemset mining for products that are often bought together.

The search is level-wise: it counts only candidates generated from the previous level's frequent itemsets
(Agrawal and Shafer, "Parallel Mining of Association Rules", 1996). Each task counts candidates in its own
baskets, and only those partial counts are shuffled. Pairs are counted with native Spark operations. Baskets are
never exploded into larger subsets, since a 1,000-product invoice alone has about 40 billion subsets of size four.
"""

import math
from collections.abc import Iterator
from functools import reduce
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.operators.aggregates import aggregate, count_by, sum_by
from tillstream.operators.skew import broadcast_if_small
from tillstream.storage import checkpoint_dataframe, materialize_to_parquet

_COUNTS_SCHEMA = "products array<bigint>, basket_count bigint"
# Maximum size (baskets x products) of the matrix that a task processes at a time.
_MATRIX_CELLS = 32_000_000
_ITEMSET_CHUNK_SIZE = 2048

Batches = Iterator[pa.RecordBatch]


def _generate_candidates(frequent_itemsets: DataFrame) -> DataFrame:
    """Generate next-level candidates by merging pairs of frequent itemsets that differ only in their last item."""
    prefix_groups = aggregate(
        frequent_itemsets,
        [F.expr("slice(products, 1, size(products) - 1)").alias("shared")],
        members=F.sort_array(F.collect_list(F.element_at("products", -1))),
    )
    return (
        prefix_groups.select("*", F.posexplode("members").alias("place", "member"))
        .selectExpr(
            "array_append(shared, member) AS stem",
            "slice(members, place + 2, size(members)) AS endings",
        )
        .selectExpr("stem", "explode(endings) AS ending")
        .selectExpr("array_append(stem, ending) AS products")
    )


def _find_frequent_pairs(baskets: DataFrame, min_baskets: int) -> DataFrame:
    """Find frequent pairs directly. Every pair of frequent products is a candidate, so no candidate list is needed."""
    items = baskets.select("products", F.posexplode("products").alias("place", "one"))
    pairs = items.selectExpr(
        "one", "explode(slice(products, place + 2, size(products))) AS other"
    )
    counts = count_by(pairs, ["one", "other"], "basket_count").where(
        F.col("basket_count") >= min_baskets
    )
    return checkpoint_dataframe(
        counts.select(F.array("one", "other").alias("products"), "basket_count")
    )


def _build_bitsets(baskets: DataFrame) -> DataFrame:
    """Encode each block of baskets as one row: sorted ``products`` and a basket bitset per product in ``holders``."""

    def pack_baskets(batches: Batches) -> Batches:
        for batch in filter(len, batches):
            block_size = max(
                1, _MATRIX_CELLS // len(batch["products"].flatten().unique())
            )
            for block in (
                batch["products"].slice(start, block_size)
                for start in range(0, len(batch), block_size)
            ):
                products, product_indices = np.unique(
                    block.flatten().to_numpy().astype(np.int64), return_inverse=True
                )
                matrix = np.zeros(
                    (len(products), math.ceil(len(block) / 64) * 64), bool
                )
                matrix[product_indices, block.value_parent_indices().to_numpy()] = True
                yield pa.record_batch(
                    {
                        "products": [products.tobytes()],
                        "holders": [np.packbits(matrix).tobytes()],
                    }
                )

    return baskets.mapInArrow(pack_baskets, "products binary, holders binary")


def _pack_candidates(candidates: DataFrame, max_itemsets: int) -> DataFrame:
    """Serialize candidates into binary ``sets`` matrices, each limited to one Arrow batch and ``max_itemsets`` rows."""

    def pack_itemsets(batches: Batches) -> Batches:
        for batch in batches:
            for start in range(0, len(batch), max_itemsets):
                items = (
                    batch["products"].slice(start, max_itemsets).flatten().to_numpy()
                )
                yield pa.record_batch({"sets": [items.astype(np.int64).tobytes()]})

    num_partitions = candidates.sparkSession.sparkContext.defaultParallelism
    return candidates.mapInArrow(pack_itemsets, "sets binary").repartition(
        num_partitions, F.xxhash64("sets")
    )


def _count_support(
    packed_candidates: DataFrame, blocks: DataFrame, size: int
) -> DataFrame:
    """Compute per-task support counts for each candidate itemset by intersecting its products' bitsets."""

    def count_partition(batches: Batches) -> Batches:
        rows = (
            row
            for batch in batches
            for row in zip(batch["sets"], batch["products"], batch["holders"])
        )
        for candidate_bytes, block_rows in groupby(rows, lambda row: row[0].as_py()):
            items, item_indices = np.unique(
                np.frombuffer(candidate_bytes, np.int64), return_inverse=True
            )
            itemsets = item_indices.reshape(-1, size)
            counts = np.zeros(len(itemsets), np.int64)
            for _, product_bytes, bitset_bytes in block_rows:
                products = np.frombuffer(product_bytes.as_py(), np.int64)
                product_indices = products.searchsorted(items).clip(
                    max=len(products) - 1
                )
                bitsets = np.frombuffer(bitset_bytes.as_py(), np.uint64).reshape(
                    len(products), -1
                )[product_indices]
                bitsets[products[product_indices] != items] = 0
                for start in range(0, len(itemsets), _ITEMSET_CHUNK_SIZE):
                    intersection = np.bitwise_and.reduce(
                        bitsets[itemsets[start : start + _ITEMSET_CHUNK_SIZE]], axis=1
                    )
                    counts[start : start + _ITEMSET_CHUNK_SIZE] += np.bitwise_count(
                        intersection
                    ).sum(axis=1, dtype=np.int64)
            nonzero_indices = np.flatnonzero(counts)
            product_lists = pa.FixedSizeListArray.from_arrays(
                items[itemsets[nonzero_indices]].ravel(), size
            )
            yield pa.record_batch(
                {
                    "products": product_lists.cast(pa.list_(pa.int64())),
                    "basket_count": counts[nonzero_indices],
                }
            )

    return (
        packed_candidates.hint("shuffle_replicate_nl")
        .crossJoin(blocks)
        .mapInArrow(count_partition, _COUNTS_SCHEMA)
    )


def _next_frequent_itemsets(
    blocks: DataFrame,
    frequent_itemsets: DataFrame,
    size: int,
    min_baskets: int,
    max_itemsets: int,
) -> DataFrame:
    """Find the frequent itemsets of ``size`` products from those of ``size - 1``.

    Packed candidates are cross-joined with basket blocks on the executors. Neither side is collected or broadcast.
    """
    counts = _count_support(
        checkpoint_dataframe(
            _pack_candidates(_generate_candidates(frequent_itemsets), max_itemsets)
        ),
        blocks,
        size,
    )
    totals = sum_by(counts, ["products"], "basket_count", "basket_count")
    return checkpoint_dataframe(totals.where(F.col("basket_count") >= min_baskets))


def frequent_sets(
    lines: DataFrame,
    max_size: int = 4,
    min_baskets: int = 5,
    one_in: int = 200,
    candidates_per_pass: int = 4_000_000,
) -> DataFrame:
    """Find itemsets of 2 to ``max_size`` products in at least ``min_baskets`` and ``1 / one_in`` of all baskets.

    A basket is the set of products sold on one invoice. The number of frequent products is at most ``one_in``
    times the mean basket size, which bounds every array built here regardless of table size.
    Each task counts at most ``candidates_per_pass`` itemsets per pass over its baskets.
    """
    sales = lines.where(
        "invoice_no IS NOT NULL AND stock_code IS NOT NULL AND quantity > 0"
    )
    basket_items = materialize_to_parquet(
        sales.select("invoice_no", "stock_code").distinct()
    )
    total_baskets = basket_items.select("invoice_no").distinct().count()
    min_support_count = max(min_baskets, math.ceil(total_baskets / one_in))

    frequent_items = checkpoint_dataframe(
        count_by(basket_items, ["stock_code"], "basket_count").where(
            F.col("basket_count") >= min_support_count
        )
    )
    filtered_items = basket_items.join(
        broadcast_if_small(frequent_items), "stock_code", "left_semi"
    )
    product_lists = aggregate(
        filtered_items,
        ["invoice_no"],
        products=F.sort_array(F.collect_list("stock_code")),
    )
    baskets = materialize_to_parquet(
        product_lists.where("size(products) > 1").select("products")
    )

    itemsets_by_size = [_find_frequent_pairs(baskets, min_support_count)]
    blocks = checkpoint_dataframe(_build_bitsets(baskets))
    for size in range(3, max_size + 1):
        itemsets_by_size.append(
            _next_frequent_itemsets(
                blocks,
                itemsets_by_size[-1],
                size,
                min_support_count,
                candidates_per_pass,
            )
        )
    return reduce(DataFrame.unionByName, itemsets_by_size).select(
        F.concat_ws(",", F.col("products").cast("array<string>")).alias("product_set"),
        F.size("products").alias("set_size"),
        "basket_count",
        (F.col("basket_count") / total_baskets).alias("basket_share"),
    )
