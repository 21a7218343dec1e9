"""Near-duplicate document clustering using b-bit MinHash with exact verification.

1. Documents with identical shingle sets are deduplicated, keeping the smallest id.
2. Documents that share an LSH bucket in any band become candidates.
3. Each candidate is compared with the hub (most central member) of its largest bucket. This connects a large
   cluster of near-duplicates with one comparison per document.
4. In large buckets that still span several components, members with too many unique shingles to reach the
   threshold are pruned. This removes large sets of documents that only share a template.
5. All remaining members are compared across components, so every edge that could change the result is tested.

Comparisons run in tiles of bounded size: pairs are screened by bit counts on packed signatures, then verified
on full shingle sets. The full table of pairs is never materialized, and each tile emits only the edges needed
to connect its components.
"""

from collections import defaultdict
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.llm.arrays import to_list_array, to_matrix, find_run_starts
from tillstream.llm.corpus import filter_by_keys, select_texts, unique_column_name
from tillstream.llm.minhash import SIGNATURE_SCHEMA, MinHash, shingle_sets
from tillstream.llm.tasks import group_bounds, map_batches, map_groups
from tillstream.operators.aggregates import aggregate, count_by
from tillstream.operators.components import connected_components
from tillstream.operators.skew import find_hot_keys, join_lookup, salted_join
from tillstream.storage import checkpoint_dataframe, materialize_to_parquet

# Target documents per block (one side of a tile), reduced if the block would exceed the shingle limit.
BLOCK_DOCUMENTS = 256
BLOCK_SHINGLES = 200_000
# A hub appears in every tile of its group. Each task joins its signature and text to about this many tiles.
SEATS_PER_TASK = 1024


def _screen_candidate_pairs(minhash: MinHash, batch: pa.RecordBatch) -> tuple:
    """Keep each tile's rows in pairs that pass the MinHash estimate, listing ``partners`` for each ``leads`` row.

    Pairs that also collide in an earlier band are skipped, since that band's tile handles them.
    """
    ids, components, bands = (
        batch[name].to_numpy() for name in ("doc_id", "component", "band")
    )
    is_left, is_right = (
        batch[name].to_numpy(zero_copy_only=False) for name in ("leads", "follows")
    )
    signatures = to_matrix(batch["signature"])
    buckets = to_matrix(batch["buckets"])
    pairs = []
    for start, end in group_bounds(batch, "tile"):
        left, right = (
            np.array(np.nonzero(is_left[start:end, None] & is_right[start:end])) + start
        )
        should_compare = (components[left] != components[right]) & (
            (left < right) | ~is_left[right]
        )
        left = left[should_compare]
        right = right[should_compare]
        is_likely_match = (
            minhash.estimate(signatures[left], signatures[right])
            >= minhash.least_estimate
        )
        left = left[is_likely_match]
        right = right[is_likely_match]
        is_new = (buckets[left, : bands[start]] != buckets[right, : bands[start]]).all(
            axis=1
        )
        pairs.append((left[is_new], right[is_new]))
    left, right = np.hstack(pairs)
    rows = np.union1d(left, right)
    partners = to_list_array(
        ids[right], np.append(np.searchsorted(left, rows), len(left))
    )
    return batch["tile"].take(rows), ids[rows], components[rows], partners


def _root(parents: dict[int, int], node: int) -> int:
    while node in parents:
        parents[node] = parents.get(parents[node], parents[node])
        node = parents[node]
    return node


def _verify_candidate_pairs(minhash: MinHash, batch: pa.RecordBatch) -> tuple:
    """Return edges between each tile's components, verified on full shingle sets. Skip already connected pairs."""
    ids, components, partners = (
        batch[name].to_pylist() for name in ("doc_id", "component", "partners")
    )
    doc_shingles, edges = shingle_sets(batch["text"], minhash.words), []
    for start, end in group_bounds(batch, "tile"):
        rows_by_doc_id, parents = defaultdict(list), {}
        for row in range(start, end):
            rows_by_doc_id[ids[row]].append(row)
        for row in range(start, end):
            for partner in (
                partner
                for doc_id in partners[row]
                for partner in rows_by_doc_id[doc_id]
            ):
                left_root = _root(parents, components[row])
                right_root = _root(parents, components[partner])
                if left_root != right_root and minhash.are_similar(
                    doc_shingles[row], doc_shingles[partner]
                ):
                    parents[max(left_root, right_root)] = min(left_root, right_root)
        edges += [(node, _root(parents, node)) for node in parents]
    return [src for src, _ in edges], [dst for _, dst in edges]


def _block_count(members: Column, block_documents: int) -> Column:
    """Return the number of blocks needed for ``members`` documents, given the bucket's ``longest`` shingle set."""
    docs_per_block = F.least(
        F.lit(block_documents), F.ceil(BLOCK_SHINGLES / F.col("longest"))
    )
    return F.ceil(members / docs_per_block)


def _build_hub_tiles(members: DataFrame, block_documents: int) -> DataFrame:
    """Build tiles that compare each document with the hub of its largest bucket.

    The hub is the member with the most bucket collisions across all bands: among edited copies, the original.
    """
    doc_buckets = aggregate(
        members,
        ["doc_id"],
        mates=F.sum("size"),
        buckets=F.collect_list(F.struct("size", "bucket", "longest")),
    )
    hub_candidates = doc_buckets.select(
        "doc_id", "mates", F.explode("buckets.bucket").alias("bucket")
    )
    hubs = aggregate(
        hub_candidates,
        ["bucket"],
        hub=F.min_by("doc_id", F.struct(-F.col("mates"), "doc_id")),
    )
    largest_buckets = doc_buckets.select(
        "doc_id", F.array_max("buckets").alias("home")
    ).select("doc_id", "home.*")
    tile = F.xxhash64(
        "bucket",
        F.pmod(F.xxhash64("doc_id"), _block_count(F.col("size"), block_documents)),
    )
    hub_pairs = (
        join_lookup(largest_buckets, hubs, ["bucket"])
        .where("doc_id != hub")
        .withColumn("tile", tile)
    )
    tile_rows = hub_pairs.selectExpr(
        "tile", "stack(2, hub, true, doc_id, false) AS (doc_id, leads)"
    ).distinct()
    return tile_rows.selectExpr(
        "tile",
        "doc_id",
        "doc_id AS component",
        "0 AS band",
        "leads",
        "NOT leads AS follows",
    )


def _get_unresolved_members(members: DataFrame) -> DataFrame:
    """Return members of multi-component buckets, with the bucket's ``size`` and largest component (``main``)."""
    component_sizes = members.groupBy("bucket", "component").count()
    buckets = aggregate(
        component_sizes,
        ["bucket"],
        size=F.sum("count"),
        main=F.max(F.struct("count", "component")),
    )
    return join_lookup(
        members.drop("size", "main"), buckets.where("size > main.count"), ["bucket"]
    )


def _count_shingles(minhash: MinHash, batch: pa.RecordBatch) -> tuple:
    """Return each distinct shingle, its document frequency in the batch, and one document that contains it."""
    sets = shingle_sets(batch["text"], minhash.words)
    shingles = np.concatenate(sets).view(np.int64)
    doc_indices = np.repeat(np.arange(len(sets)), list(map(len, sets)))
    order = np.argsort(shingles)
    run_starts = find_run_starts(shingles[order])
    rows = doc_indices[order[run_starts]]
    counts = np.diff(run_starts, append=len(order))
    return (
        shingles[order[run_starts]],
        counts,
        batch["doc_id"].take(rows),
        batch["version"].take(rows),
    )


def _prune_unmatchable_members(
    members: DataFrame, is_large: Column, texts: DataFrame, minhash: MinHash
) -> DataFrame:
    """Drop members of large buckets that provably cannot reach the similarity threshold with any other member.

    A shingle unique to one document in those buckets counts toward every union but no intersection.
    """
    member_texts = filter_by_keys(
        texts, F.col("doc_id"), members.where(is_large).select("doc_id")
    )
    schema = "shingle bigint, holders int, doc_id bigint, version bigint"
    counts = map_batches(
        member_texts.withColumn("version", F.xxhash64("text")),
        partial(_count_shingles, minhash),
        schema,
    )
    counts = aggregate(
        counts,
        ["shingle"],
        holders=F.sum("holders"),
        doc_id=F.max("doc_id"),
        version=F.max("version"),
    )
    unique_counts = aggregate(
        counts.where("holders = 1").groupBy("doc_id", "version").count(),
        ["doc_id"],
        own=F.min("count"),
    )

    max_intersection = F.col("n_shingles") - F.zeroifnull("own")
    min_union = F.zeroifnull("own") + F.greatest("shortest", max_intersection)
    can_match = 100 * max_intersection >= minhash.percent * min_union
    return (
        join_lookup(members, unique_counts, ["doc_id"], "left")
        .where(~is_large | can_match)
        .drop("own")
    )


def _remaining_tiles(unsettled: DataFrame, block_documents: int) -> DataFrame:
    """Build tiles that compare members outside a bucket's largest component with all its members, block by block."""
    in_main = F.col("component") == F.col("main.component")
    n_other = _block_count(F.col("size") - F.col("main.count"), block_documents)
    n_main = _block_count(F.col("main.count"), block_documents)
    block = F.when(in_main, n_other + F.pmod(F.xxhash64("doc_id"), n_main)).otherwise(
        F.pmod(F.xxhash64("doc_id"), n_other)
    )
    paired_blocks = F.sequence(
        F.lit(0), F.when(in_main, n_other).otherwise(n_other + n_main) - 1
    )
    return unsettled.select(
        "*", block.alias("own"), F.explode(paired_blocks).alias("facing")
    ).selectExpr(
        "xxhash64(bucket, least(own, facing), greatest(own, facing)) AS tile",
        "doc_id",
        "component",
        "band",
        "own <= facing AS leads",
        "own >= facing AS follows",
    )


def _relabel_components(df: DataFrame, component_mapping: DataFrame) -> DataFrame:
    """Replace each row's ``component`` with the component it was merged into."""
    joined = join_lookup(
        df, component_mapping.toDF("component", "joined"), ["component"], "left"
    )
    return joined.withColumn("component", F.coalesce("joined", "component")).drop(
        "joined"
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    block_documents: int = BLOCK_DOCUMENTS,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the smallest connected id) and ``kept`` for each row.

    Texts that are null or have no words match nothing. Rows with a null id also match nothing; they get a null
    component and are kept. Rows with a duplicate id each get a result but count as one document, with the
    edges of all its texts. Other columns are ignored.
    """
    docs = select_texts(docs)
    all_signatures = materialize_to_parquet(
        map_batches(docs, minhash.sign, SIGNATURE_SCHEMA)
    )
    can_match = (F.col("n_shingles") > 0) & F.col("doc_id").isNotNull()
    dedup_keys = ["digest", "n_shingles", "buckets", "signature"]
    deduped = materialize_to_parquet(
        aggregate(
            all_signatures.where(can_match),
            dedup_keys,
            doc_id=F.min("doc_id"),
            copies=F.count("*"),
        )
    )

    banded = deduped.select(
        "doc_id", "n_shingles", F.posexplode("buckets").alias("band", "bucket")
    )
    size_aggs = {
        "size": F.count("*"),
        "shortest": F.min("n_shingles"),
        "longest": F.max("n_shingles"),
    }
    shared_buckets = aggregate(banded, ["bucket"], **size_aggs).where("size > 1")
    members = checkpoint_dataframe(
        join_lookup(banded, shared_buckets, ["bucket"], counted_in="size")
    )
    candidate_ids = members.select("doc_id")
    signatures = filter_by_keys(
        deduped.select("doc_id", "buckets", "signature"), F.col("doc_id"), candidate_ids
    )
    texts = materialize_to_parquet(
        filter_by_keys(docs, F.col("doc_id"), candidate_ids).distinct()
    )

    def find_components(tiles: DataFrame) -> DataFrame:
        schema = "tile bigint, doc_id bigint, component bigint, partners array<bigint>"
        tiles = checkpoint_dataframe(tiles)
        hot_keys = find_hot_keys(
            count_by(tiles, ["doc_id"]), ["doc_id"], SEATS_PER_TASK
        )
        with_signatures = salted_join(tiles, signatures, hot_keys)
        # Row order decides which side of a pair lists the other, so it must be deterministic across task retries.
        screened = map_groups(
            with_signatures,
            "tile",
            partial(_screen_candidate_pairs, minhash),
            schema,
            order=["doc_id"],
        )
        with_texts = salted_join(screened, texts, hot_keys)
        edges = map_groups(
            with_texts,
            "tile",
            partial(_verify_candidate_pairs, minhash),
            "a bigint, b bigint",
        )
        return connected_components(edges, "a", "b")

    hub_components = find_components(_build_hub_tiles(members, block_documents))
    unresolved = _get_unresolved_members(
        _relabel_components(
            members.withColumn("component", F.col("doc_id")), hub_components
        )
    )
    is_large = _block_count(F.col("size") - F.col("main.count"), block_documents) > 1
    if not unresolved.where(is_large).isEmpty():
        unresolved = _get_unresolved_members(
            _prune_unmatchable_members(unresolved, is_large, texts, minhash)
        )
    merged_components = find_components(_remaining_tiles(unresolved, block_documents))

    canonical_ids = deduped.where("copies > 1").select(
        "digest", F.col("doc_id").alias("original")
    )
    labeled = join_lookup(
        all_signatures.select("doc_id", "n_shingles", "digest"),
        canonical_ids,
        ["digest"],
        "left",
    )
    labeled = labeled.withColumn(
        "component", F.coalesce(F.when(can_match, F.col("original")), "doc_id")
    )
    return _relabel_components(
        _relabel_components(labeled, hub_components), merged_components
    ).selectExpr(
        "doc_id",
        "n_shingles",
        "component AS component_id",
        "doc_id <=> component AS kept",
    )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, preserving all columns.

    Rows with a null id or no words are kept. Among rows with a duplicate id, the one with the smallest hash is kept.
    """
    groups = find_near_duplicate_groups(docs, minhash).dropna(subset="doc_id")
    dedup_flags = aggregate(
        groups, ["doc_id"], kept=F.some("kept"), repeated=F.count("*") > 1
    )
    dedup_flags = checkpoint_dataframe(dedup_flags.where("repeated OR NOT kept"))
    unique_docs = filter_by_keys(
        docs, F.col("doc_id"), dedup_flags.select("doc_id"), "left_anti"
    )
    duplicate_ids = dedup_flags.where("kept").select("doc_id")
    row_col = unique_column_name(docs, "row")
    if duplicate_ids.isEmpty():
        return unique_docs
    min_hash_row = F.min_by(F.struct("*"), F.xxhash64(F.to_json(F.struct("*")))).alias(
        row_col
    )
    return unique_docs.union(
        filter_by_keys(docs, F.col("doc_id"), duplicate_ids)
        .groupBy("doc_id")
        .agg(min_hash_row)
        .select(f"{row_col}.*")
    )
