"""Approximate maximum inner product search using an inverted file (IVF) index and an adaptive dimension scan.

Each vector is assigned to the inverted list of its nearest centroid. The lists are concatenated and split into
fixed-size shards, so small lists share a shard and a large one spans many. Each query is routed to the shards
of the lists it probes, and each task scans one shard for one block of queries
(:mod:`tillstream.llm.dimension_scan`). The number of lists to probe is tuned by running a brute-force search
over all vectors for a sample of the queries.
"""

import math
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstream.llm.arrays import (
    to_list_array,
    sizes_to_offsets,
    concat_ranges,
    find_run_starts,
)
from tillstream.llm.dimension_scan import (
    VectorPage,
    TopKScan,
    top_k_per_query,
    inner_products,
)
from tillstream.llm.tasks import group_bounds, map_batches, map_groups
from tillstream.operators.aggregates import aggregate
from tillstream.operators.skew import broadcast_if_small
from tillstream.storage import checkpoint_dataframe, materialize_to_parquet

_PAGE_ROWS = 256
# Limit on the elements gathered per scan step, and the batch size, with each row counted as 64 bytes.
_ELEMENTS_PER_STEP = 1 << 21
_BATCH_BYTES = 64 * 1024
_RESULT_SCHEMA = "query_id bigint, vec_id bigint, score double"


@dataclass(frozen=True)
class SearchSettings:
    """Centroids are fitted on ``sample_rows`` vectors, and the probe count is tuned on ``sample_queries`` queries.

    The probe count is the smallest that reaches the target ``recall`` on those queries. Each task scans
    a shard of about ``shard_numbers`` vector components for about ``block_queries`` queries.
    """

    recall: float = 0.97
    sample_rows: int = 50_000
    sample_queries: int = 256
    max_lists: int = 4096
    block_width: int = 16
    caution: float = 2.1
    shard_numbers: int = 1 << 19
    block_queries: int = 8192


def filter_valid_vectors(embeddings: DataFrame) -> DataFrame:
    """Return ``vec_id`` and a double-precision ``embedding`` for the rows that are valid for search.

    Drops rows with a null id and vectors that are null, all zero, or contain a null or non-finite
    component. Deduplicates by id, keeping the greatest vector. Other columns are ignored.
    """
    typed = embeddings.selectExpr(
        "bigint(vec_id) AS vec_id", "CAST(embedding AS array<double>) AS embedding"
    )
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    valid = typed.where(
        F.isnotnull("vec_id")
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )
    return aggregate(valid, ["vec_id"], embedding=F.max("embedding"))


def _sample_vectors(vectors: DataFrame, n_rows: int) -> pa.Table:
    return vectors.orderBy(F.xxhash64("vec_id")).limit(n_rows).toArrow()


def _rank_top_k(results: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return results.select("query_id", rank.alias("rank"), *results.columns[1:]).where(
        F.col("rank") <= k
    )


@dataclass(frozen=True)
class _CoarseQuantizer:
    """A random rotation and unit-norm centroids in the rotated space."""

    rotation: np.ndarray
    block_width: int
    centroids: np.ndarray | None = None

    @classmethod
    def fit(
        cls,
        sample: pa.Table,
        dimensions: int,
        n_lists: int,
        block_width: int,
        n_iterations: int = 8,
    ) -> Self:
        """Fit centroids with spherical k-means, initialized from the first rows of the sample."""
        padded_dim = math.ceil(dimensions / block_width) * block_width
        rotation = np.linalg.qr(
            np.random.default_rng(0).standard_normal((padded_dim, padded_dim))
        ).Q
        if not len(sample):
            return cls(rotation, block_width, np.eye(1, padded_dim, dtype=np.float32))
        points = cls(rotation, block_width).page(sample).directions()
        centroids = points[:n_lists]
        for _ in range(n_iterations):
            sums = centroids * 1e-3
            for start in range(0, len(points), 1024):
                chunk = points[start : start + 1024]
                np.add.at(sums, (chunk @ centroids.T).argmax(axis=1), chunk)
            centroids = sums / np.linalg.norm(sums, axis=1, keepdims=True)
        return cls(rotation, block_width, centroids)

    def page(self, rows: pa.RecordBatch | pa.Table) -> VectorPage:
        """Build a ``VectorPage`` from one or more rows. Short vectors are zero-padded."""
        sizes = pc.list_value_length(rows["embedding"]).to_numpy()
        if sizes.max() > len(self.rotation):
            raise ValueError(
                f"the index takes vectors of at most {len(self.rotation)} dimensions"
            )
        padded = np.zeros((len(rows), len(self.rotation)))
        padded[np.arange(len(self.rotation)) < sizes[:, None]] = pc.list_flatten(
            rows["embedding"]
        ).to_numpy()
        return VectorPage.of(
            rows["vec_id"].to_numpy(), padded, self.rotation, self.block_width
        )

    def closeness(self, rows: pa.RecordBatch | pa.Table) -> np.ndarray:
        return self.page(rows).directions() @ self.centroids.T

    def probe_order(self, queries: pa.RecordBatch | pa.Table) -> np.ndarray:
        return np.argsort(-self.closeness(queries), axis=1, kind="stable")

    def file(self, batch: pa.RecordBatch) -> tuple:
        return batch["vec_id"], batch["embedding"], self.closeness(batch).argmax(axis=1)

    def lay_out(self, batch: pa.RecordBatch) -> tuple:
        """Serialize each page to one row. All vectors in a page belong to the same list and shard."""
        starts = find_run_starts(batch["page"].to_numpy())
        pages = [
            self.page(batch[start:end]) for start, end in group_bounds(batch, "page")
        ]
        fields = ([field.tobytes() for field in column] for column in zip(*pages))
        return batch["shard"].take(starts), batch["list_no"].take(starts), *fields

    def route(
        self, shard_spans: np.ndarray, probes: int, batch: pa.RecordBatch
    ) -> tuple:
        """Return one row per query and target shard, with the lists to probe in that shard."""
        lists = self.probe_order(batch)[:, :probes]
        first_shards, shard_counts = shard_spans[:, lists.ravel()]
        query_indices = np.repeat(np.arange(lists.size) // lists.shape[1], shard_counts)
        routes = np.array(
            [
                np.repeat(lists.ravel(), shard_counts),
                concat_ranges(first_shards, shard_counts),
                query_indices,
            ]
        )
        lists, shards, query_indices = routes[:, np.lexsort(routes)]
        starts = find_run_starts(query_indices, shards)
        return (
            *batch.take(query_indices[starts]).columns,
            shards[starts],
            to_list_array(lists, np.append(starts, len(lists))),
        )

    def scan(
        self, k: int, pruning_margin: float, queries: pa.Table, pages: pa.Table
    ) -> pa.Table:
        query_rows = np.empty(0, np.int64)
        ids = np.empty(0, np.int64)
        scores = np.empty(0)
        if len(queries):
            scan = TopKScan(self.page(queries), k, pruning_margin)
            query_indices, lists = (
                fn(queries["lists"]).to_numpy()
                for fn in (pc.list_parent_indices, pc.list_flatten)
            )
            for row in pages.sort_by(
                [("list_no", "ascending"), ("ids", "ascending")]
            ).to_pylist():
                page = VectorPage.from_bytes(
                    *(row[field] for field in VectorPage._fields), self.block_width
                )
                page_queries = query_indices[lists == row["list_no"]]
                step = max(_ELEMENTS_PER_STEP // page.originals.size, 1)
                for start in range(0, len(page_queries), step):
                    scan.visit(page, page_queries[start : start + step])
            has_result = scan.scores > -np.inf
            query_rows = np.nonzero(has_result)[0]
            ids = scan.ids[has_result]
            scores = scan.scores[has_result]
        return pa.table(
            {
                "query_id": queries["vec_id"].take(query_rows),
                "vec_id": ids,
                "score": scores,
            }
        )


def _brute_force_search(
    space: _CoarseQuantizer, queries: VectorPage, k: int, batch: pa.RecordBatch
) -> tuple:
    page = space.page(batch)
    approx_scores = queries.originals @ page.originals.T
    kth = max(len(batch) - k - 1, 0)
    thresholds = (
        np.partition(approx_scores, kth, axis=1)[:, kth]
        - 1e-12 * queries.norms * page.norms.max()
    )
    query_indices, rows = np.nonzero(
        (approx_scores >= thresholds[:, None]) & (queries.ids[:, None] != page.ids)
    )
    by_query = zip(
        queries.originals,
        np.split(rows, np.searchsorted(query_indices, np.arange(1, len(queries.ids)))),
    )
    scores = np.concatenate(
        [
            inner_products(query, page.originals[candidates])
            for query, candidates in by_query
        ]
    )
    top_k, _ = top_k_per_query(query_indices, page.ids[rows], scores, k)
    return (
        queries.ids[query_indices[top_k]],
        page.ids[rows[top_k]],
        scores[top_k],
        batch["list_no"].take(rows[top_k]),
    )


class VectorIndex:
    """An IVF index over the valid rows of ``embeddings``, stored as tables in the shared directory."""

    def __init__(
        self, embeddings: DataFrame, settings: SearchSettings = SearchSettings()
    ):
        self._settings = settings
        vectors = materialize_to_parquet(filter_valid_vectors(embeddings))
        n_vectors, dimensions = vectors.agg(
            F.count("*"), F.max(F.size("embedding"))
        ).first()
        n_lists = min(math.isqrt(n_vectors), settings.max_lists)
        self._space = _CoarseQuantizer.fit(
            _sample_vectors(vectors, settings.sample_rows),
            dimensions or 1,
            n_lists,
            settings.block_width,
        )
        schema = "vec_id bigint, embedding array<double>, list_no int"
        self._filed = materialize_to_parquet(
            map_batches(vectors, self._space.file, schema, _BATCH_BYTES)
        )

        sizes = np.zeros(len(self._space.centroids), np.int64)
        for list_no, size in self._filed.groupBy("list_no").count().collect():
            sizes[list_no] = size
        offsets = sizes_to_offsets(sizes)
        shard_rows = max(settings.shard_numbers // len(self._space.rotation), 1)
        first_shards = offsets[:-1] // shard_rows
        last_shards = (offsets[1:] - 1) // shard_rows
        self._shard_spans = np.array(
            [first_shards, (last_shards - first_shards + 1) * (sizes > 0)]
        )

        start, size = (F.lit(values)[F.col("list_no")] for values in (offsets, sizes))
        position = F.pmod(F.xxhash64("vec_id"), size)
        sharded = self._filed.withColumn(
            "shard", F.floor((start + position) / shard_rows)
        )
        sharded = sharded.withColumn(
            "page",
            (sharded.shard + F.floor(position / _PAGE_ROWS)) * len(sizes)
            + sharded.list_no,
        )
        schema = "shard bigint, list_no int, ids binary, originals binary, norms binary, blocks binary"
        self.pages = materialize_to_parquet(
            map_groups(
                sharded,
                "page",
                self._space.lay_out,
                schema,
                _BATCH_BYTES,
                order=["vec_id"],
            )
        )

    def _true_neighbours(self, sample: pa.Table, k: int) -> DataFrame:
        search = partial(_brute_force_search, self._space, self._space.page(sample), k)
        return _rank_top_k(
            map_batches(
                self._filed, search, f"{_RESULT_SCHEMA}, list_no int", 8 * _BATCH_BYTES
            ),
            k,
        )

    def _probes_needed(self, queries: DataFrame, k: int) -> int:
        sample = _sample_vectors(queries, self._settings.sample_queries)
        if not len(sample):
            return 1
        ground_truth = self._true_neighbours(sample, k).toArrow()
        query_indices = pc.index_in(
            ground_truth["query_id"], sample["vec_id"]
        ).to_numpy()
        probe_ranks = np.argsort(self._space.probe_order(sample), axis=1)[
            query_indices, ground_truth["list_no"].to_numpy()
        ]
        return (
            int(np.quantile(probe_ranks, self._settings.recall, method="higher")) + 1
            if len(probe_ranks)
            else 1
        )

    def search(
        self, queries: DataFrame, k: int, probes: int | None = None
    ) -> DataFrame:
        """Return each valid query's approximate top ``k``: ``query_id``, 1-based ``rank``, ``vec_id``, exact ``score``.

        Queries have the same columns as ``embeddings`` and never match their own id. Ties are broken by
        the smaller id. Queries whose probed lists contain fewer than ``k`` candidates are retried on all lists.
        """
        queries = materialize_to_parquet(filter_valid_vectors(queries))
        probes = probes or self._probes_needed(queries, k)
        n_lists = len(self._space.centroids)
        results = materialize_to_parquet(self._scan(queries, k, probes))
        complete_ids = results.where(F.col("rank") == k).select("query_id")
        incomplete_queries = queries.join(
            complete_ids.toDF("vec_id"), "vec_id", "left_anti"
        )
        if probes >= n_lists or incomplete_queries.isEmpty():
            return results
        return results.join(complete_ids, "query_id", "left_semi").union(
            self._scan(incomplete_queries, k, n_lists)
        )

    def _scan(self, queries: DataFrame, k: int, probes: int) -> DataFrame:
        quantizer = self._space
        pruning_margin = self._settings.caution
        schema = (
            "vec_id bigint, embedding array<double>, shard bigint, lists array<int>"
        )
        routed = map_batches(
            queries,
            partial(quantizer.route, self._shard_spans, probes),
            schema,
            _BATCH_BYTES // 16,
        )
        block_counts = aggregate(
            routed, ["shard"], parts=F.ceil(F.count("*") / self._settings.block_queries)
        )
        block_counts = broadcast_if_small(checkpoint_dataframe(block_counts))
        routed = routed.join(block_counts, "shard").withColumn(
            "part", F.pmod(F.xxhash64("vec_id"), "parts")
        )
        pages = self.pages.join(block_counts, "shard").selectExpr(
            "*", "explode(sequence(0, parts - 1)) AS part"
        )
        tiles = routed.groupBy("shard", "part").cogroup(pages.groupBy("shard", "part"))
        return _rank_top_k(
            tiles.applyInArrow(
                lambda query_block, shard: quantizer.scan(
                    k, pruning_margin, query_block, shard
                ),
                _RESULT_SCHEMA,
            ),
            k,
        )

    def recall(self, results: DataFrame, queries: DataFrame, k: int) -> float:
        """Estimate recall@k of ``results`` against brute-force ground truth for a sample of the queries.

        The sample is taken from the opposite end of the hash order to the one used to tune the probe count.
        """
        sample = (
            filter_valid_vectors(queries)
            .orderBy(F.xxhash64("vec_id").desc())
            .limit(self._settings.sample_queries)
        )
        if not len(sample := sample.toArrow()):
            return 1.0
        ground_truth = checkpoint_dataframe(
            self._true_neighbours(sample, k).select("query_id", "vec_id")
        )
        n_missed = (
            ground_truth.count()
            - results.join(F.broadcast(ground_truth), ["query_id", "vec_id"]).count()
        )
        return 1 - n_missed / max(ground_truth.count(), 1)
