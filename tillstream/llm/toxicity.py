"""Score document toxicity with ordinal regression on word and word-stem counts.

There is no built-in blocklist, so any language with labelled documents is supported. Spark computes each
term's document frequency in clean and toxic examples, and terms associated with toxicity become the features.
Scoring makes a single pass over each full text and needs no shuffle.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.llm.arrays import (
    sliding_uint64,
    flatten_to_bytes,
    to_list_array,
    find_marked_runs,
    mix64,
    find_run_starts,
    hash_spans,
)
from tillstream.llm.corpus import select_texts
from tillstream.llm.ordinal import OrdinalModel, SparseMatrix
from tillstream.llm.tasks import map_batches, map_column
from tillstream.models.saved import SavedModel
from tillstream.operators.aggregates import aggregate
from tillstream.storage import materialize_to_parquet

STEM_BYTES = (4, 6)
_TERM_BITS = 44
# Critical value of the G statistic at p = 0.001.
_CHI_SQUARE_THRESHOLD = 10.83
# Minimum effect size for a term. In a large sample, even common words are statistically significant.
_MIN_ODDS_RATIO = 3


def _term_counts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the document index, hash and count of each distinct lowercased word and stem, sorted by document."""
    data, offsets = flatten_to_bytes(pc.utf8_lower(texts))
    in_word = (data >= 0x80) | (data - ord("a") < 26) | (data - ord("0") < 10)
    # In UTF-8, non-ASCII punctuation starts with C2 (two bytes), or with E2 80 or E3 80 (three bytes).
    two_byte = np.flatnonzero(data == 0xC2)
    three_byte = np.flatnonzero((data[:-1] | 1 == 0xE3) & (data[1:] == 0x80))
    in_word[
        np.concatenate(
            [two_byte, two_byte + 1, three_byte, three_byte + 1, three_byte + 2]
        )
    ] = False
    starts, ends = find_marked_runs(in_word, offsets)

    doc_indices = np.repeat(
        np.arange(len(texts), dtype=np.uint64),
        np.diff(np.searchsorted(starts, offsets)),
    )
    parts = [(doc_indices, hash_spans(data, starts, ends))]
    prefixes = sliding_uint64(data)[starts]
    for size in STEM_BYTES:
        has_stem = ends - starts > size
        parts.append(
            (doc_indices[has_stem], mix64(prefixes[has_stem] << 8 * (8 - size)))
        )
    packed_keys = np.sort(
        np.concatenate(
            [doc << _TERM_BITS | term >> 64 - _TERM_BITS for doc, term in parts]
        )
    )
    run_starts = find_run_starts(packed_keys)
    unique_keys = packed_keys[run_starts].view(np.int64)
    return (
        unique_keys >> _TERM_BITS,
        unique_keys & (1 << _TERM_BITS) - 1,
        np.diff(run_starts, append=len(packed_keys)),
    )


def _term_frequency_matrix(terms: np.ndarray, texts: pa.Array) -> SparseMatrix:
    """Build the document-term count matrix for ``terms``, given in ascending order."""
    doc_indices, term_hashes, counts = _term_counts(texts)
    columns = (
        pc.index_in(term_hashes, pa.array(terms, pa.int64())).fill_null(-1).to_numpy()
    )
    in_vocab = columns >= 0
    return SparseMatrix(
        len(texts), doc_indices[in_vocab], columns[in_vocab], counts[in_vocab]
    )


def _log_count_features(term_matrix: SparseMatrix) -> SparseMatrix:
    return term_matrix._replace(values=np.log1p(term_matrix.values))


def _to_valid_utf8(text: Column) -> Column:
    return F.make_valid_utf8(text.cast("string"))


@dataclass(frozen=True)
class ToxicityModel(OrdinalModel, SavedModel):
    """Ordinal regression model whose features are the log-scaled counts of ``terms``."""

    terms: list[int]

    def _assess(self, texts: pa.Array) -> pa.Array:
        probs = self.probabilities(
            _log_count_features(_term_frequency_matrix(self.terms, texts))
        )
        grades = np.array(self.grades)
        median = grades[(np.cumsum(probs, axis=1) < 0.5).sum(axis=1)].astype(np.int32)
        columns = [probs @ grades, median, probs @ (grades > 0), median > 0]
        return pa.StructArray.from_arrays(
            columns, ["expected_severity", "grade", "toxic_probability", "toxic"]
        )

    def assess(self, text: Column) -> Column:
        """Return a struct of ``expected_severity``, the median ``grade``, ``toxic_probability`` and ``toxic``.

        Toxic means a grade above 0. Null or empty text is scored like any text with no known terms.
        """
        return_type = "struct<expected_severity: double, grade: int, toxic_probability: double, toxic: boolean>"
        return map_column(_to_valid_utf8(text), self._assess, return_type)


def _document_frequencies(batch: pa.RecordBatch) -> tuple:
    doc_indices, terms, _ = _term_counts(batch["text"])
    tagged = np.sort(terms << 1 | (batch["grade"].to_numpy() > 0)[doc_indices])
    run_starts = find_run_starts(tagged >> 1)
    return (
        tagged[run_starts] >> 1,
        np.diff(run_starts, append=len(tagged)),
        np.add.reduceat(tagged & 1, run_starts),
    )


def _vectorize_examples(terms: np.ndarray, batch: pa.RecordBatch) -> tuple:
    matrix = _term_frequency_matrix(terms, batch["text"])
    offsets = np.searchsorted(matrix.rows, np.arange(len(batch) + 1))
    return (
        batch["order"],
        batch["grade"],
        to_list_array(matrix.columns, offsets),
        to_list_array(matrix.values, offsets),
    )


def _infer_grades_from_flags(
    term_matrix: SparseMatrix, num_terms: int, flags: np.ndarray, top_grade: int
) -> np.ndarray:
    """Bin flagged rows into grades 1 to ``top_grade`` by quantile of their count of flag-predictive terms."""
    is_abusive = (
        np.array(
            OrdinalModel.fit(_log_count_features(term_matrix), num_terms, flags).weights
        )
        > 0.5
    )
    abusive_counts = term_matrix.times(is_abusive)
    bin_edges = np.quantile(
        abusive_counts[flags > 0], np.arange(1, top_grade) / top_grade
    )
    return np.where(flags > 0, 1 + np.searchsorted(bin_edges, abusive_counts), 0)


@dataclass(frozen=True)
class ToxicityTrainer:
    """Fits a model on a bounded sample: the ``max_examples`` labelled documents with the lowest id hashes.

    Features are capped at ``max_terms`` terms and at ``max_cells`` non-zero entries in the document-term
    matrix, which is held in memory during training. Binary labels carry no severity information, so in that
    case toxic examples are graded from 1 to ``top_grade`` by their count of abusive terms.
    """

    max_examples: int = 50_000
    max_terms: int = 20_000
    max_cells: int = 2_000_000
    top_grade: int = 3

    def _telling_terms(self, examples: DataFrame) -> np.ndarray:
        """Select terms overrepresented in toxic examples, by odds ratio and G-test, in ascending order."""
        total_count, toxic_count = examples.agg(
            F.count("*"), F.count_if(F.col("grade") > 0)
        ).first()
        if toxic_count in (0, total_count):
            return np.empty(0, np.int64)
        counts = map_batches(
            examples, _document_frequencies, "term bigint, holders bigint, toxic bigint"
        )
        counts = aggregate(
            counts, ["term"], holders=F.sum("holders"), toxic=F.sum("toxic")
        )

        def g_component(observed: Column, class_prior: float) -> Column:
            return (
                2
                * observed
                * F.zeroifnull(F.log(observed / (counts.holders * class_prior)))
            )

        prior = toxic_count / total_count
        g_statistic = g_component(counts.toxic, prior) + g_component(
            counts.holders - counts.toxic, 1 - prior
        )
        meets_odds_ratio = counts.toxic * (1 - prior) >= _MIN_ODDS_RATIO * prior * (
            counts.holders - counts.toxic
        )
        candidates = counts.where(
            meets_odds_ratio & (g_statistic >= _CHI_SQUARE_THRESHOLD)
        )
        top_terms = (
            candidates.orderBy(g_statistic.desc(), "term")
            .limit(self.max_terms)
            .toArrow()
        )
        return np.sort(
            top_terms["term"].to_numpy()[
                np.cumsum(top_terms["holders"].to_numpy()) <= self.max_cells
            ]
        )

    def fit(
        self, docs: DataFrame, labels: DataFrame, label_col: str = "toxic"
    ) -> ToxicityModel:
        """Train on the ``label_col`` column of ``labels``: 0 is clean, and higher integers are more severe.

        Labels with a null id or grade are dropped, each document takes its highest grade, and examples
        are deduplicated. With no examples, the model classifies everything as clean.
        """
        doc_grades = aggregate(
            labels, ["doc_id"], grade=F.max(F.col(label_col).cast("int"))
        ).dropna()
        sample = doc_grades.orderBy(F.xxhash64("doc_id")).limit(self.max_examples)
        examples = select_texts(docs).join(F.broadcast(sample), "doc_id")
        examples = materialize_to_parquet(
            examples.select(
                _to_valid_utf8(F.col("text")).alias("text"), "grade"
            ).distinct()
        )
        terms = self._telling_terms(examples)

        with_sort_key = examples.withColumn("order", F.xxhash64("text", "grade"))
        schema = "order bigint, grade int, columns array<int>, counts array<int>"
        table = (
            map_batches(with_sort_key, partial(_vectorize_examples, terms), schema)
            .toArrow()
            .sort_by("order")
        )
        columns, counts = (
            pc.list_flatten(table[name]).to_numpy() for name in ("columns", "counts")
        )
        term_matrix = SparseMatrix(
            len(table),
            pc.list_parent_indices(table["columns"]).to_numpy(),
            columns,
            counts,
        )
        grades = table["grade"].to_numpy()
        if set(grades) == {0, 1}:
            grades = _infer_grades_from_flags(
                term_matrix, len(terms), grades, self.top_grade
            )
        model = OrdinalModel.fit(_log_count_features(term_matrix), len(terms), grades)
        weights = np.array(model.weights)
        return ToxicityModel(
            model.grades,
            model.thresholds,
            weights[weights > 0].tolist(),
            terms[weights > 0].tolist(),
        )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, max_probability: float = 0.5
) -> DataFrame:
    """Keep rows whose ``text`` has a toxic probability of at most ``max_probability``, unchanged, duplicates included."""
    return docs.where(
        model.assess(F.col("text"))["toxic_probability"] <= max_probability
    )
