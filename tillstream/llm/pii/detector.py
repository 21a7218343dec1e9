"""Detect and redact PII spans in text.

Both steps are row-level column expressions, so they scan the corpus once, need no shuffle, and run no
Python on the executors.
"""

from collections.abc import Callable
from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.llm.pii import boosting
from tillstream.llm.pii.candidates import KINDS, find_candidates
from tillstream.llm.pii.features import features
from tillstream.llm.spans import slice_bytes, let, prefix_scan
from tillstream.models.saved import SavedModel
from tillstream.storage import checkpoint_dataframe

_BYTE_ORDER_MARK = "\ufeff".encode("utf-32-be")


def _label_candidates(examples: DataFrame, max_candidates: int) -> DataFrame:
    """Label candidates positive if they overlap a labelled span of the same kind. Hold out 25% of the texts."""
    candidates = examples.select("spans", "text", F.xxhash64("text").alias("order"))
    candidates = candidates.withColumn(
        "it", F.explode(find_candidates(candidates.text))
    ).drop("text")
    cand = candidates.it
    sample = (
        candidates.where(~cand.certain).orderBy("order", "it").limit(max_candidates)
    )
    is_positive = F.exists(
        "spans",
        lambda gold: (gold.kind == cand.kind)
        & (gold.start < cand.end)
        & (cand.start < gold.end),
    )
    return sample.select(
        cand.kind.alias("kind"),
        features(cand).alias("features"),
        F.coalesce(is_positive, F.lit(False)).alias("label"),
        (F.col("order") % 4 == 0).alias("held_out"),
    )


def _count_distinct_rows(df: DataFrame) -> list[np.ndarray]:
    """Collect the distinct rows as one array per column, followed by an array of row counts."""
    row_counts = sorted(df.groupBy(*df.columns).count().collect())
    if not row_counts:
        raise ValueError(
            "the examples hold too few candidates to fit and calibrate a model"
        )
    return [np.array(column) for column in zip(*row_counts)]


def _prefix_max_end(spans: Column) -> Column:
    """Return the maximum ``end`` preceding each span (0 for the first), followed by the overall maximum."""
    return F.concat(F.array(F.lit(0)), prefix_scan(spans["end"], F.greatest))


def _sort_spans(spans: Column, *keys: Callable[[Column], Column]) -> Column:
    def with_sort_keys(span: Column) -> Column:
        return F.struct(
            *(key(span).alias(f"key{i}") for i, key in enumerate(keys)),
            span.alias("span"),
        )

    return F.sort_array(F.transform(spans, with_sort_keys))["span"]


def _drop_nested_spans(spans: Column) -> Column:
    """Drop spans contained in another span, unless they are flagged ``certain``."""

    def drop_contained(ordered: Column, max_ends: Column) -> Column:
        return F.filter(
            ordered, lambda span, i: span.certain | (span.end > max_ends[i])
        )

    sorted_spans = _sort_spans(
        spans,
        lambda span: span.start,
        lambda span: -span.end,
        lambda span: ~span.certain,
    )
    return let(
        sorted_spans,
        lambda ordered: let(
            _prefix_max_end(ordered), lambda max_ends: drop_contained(ordered, max_ends)
        ),
    )


@dataclass(frozen=True)
class Detector(SavedModel):
    """PII detector using boosted trees, sigmoid calibration of their margin, and per-kind probability thresholds."""

    trees: list[boosting.Tree]
    slope: float
    intercept: float
    thresholds: dict[str, float]

    @classmethod
    def fit(
        cls, examples: DataFrame, max_candidates: int = 100_000, miss_cost: float = 2.0
    ) -> Self:
        """Train on rows of ``text`` and ground-truth ``spans``, each with a ``kind``, ``start`` and ``end``.

        Samples the first ``max_candidates`` candidates, ordered by text hash. Thresholds are tuned using
        ``miss_cost``, the cost of a false negative relative to a false positive.
        """
        sample = checkpoint_dataframe(_label_candidates(examples, max_candidates))
        trees = boosting.fit_trees(
            *_count_distinct_rows(
                sample.where("NOT held_out").select("features", "label")
            )
        )
        margin = boosting.margin(trees, sample.features).alias("margin")
        kinds, margins, labels, weights = _count_distinct_rows(
            sample.where("held_out").select("kind", margin, "label")
        )
        slope, intercept = boosting.fit_calibration(margins, labels, weights)
        probs = boosting.sigmoid(slope * margins + intercept)
        thresholds = {
            kind: boosting.find_best_threshold(
                probs, labels, weights * (kinds == kind), miss_cost
            )
            for kind in KINDS
        }
        return cls(trees, slope, intercept, thresholds)

    def _judged(self, candidate: Column) -> Column:
        margin = let(
            features(candidate), lambda values: boosting.margin(self.trees, values)
        )
        calibrated = 1 / (1 + F.exp(-(self.slope * margin + self.intercept)))
        probability = (
            F.when(candidate.certain, 1.0).otherwise(calibrated).alias("probability")
        )
        return F.struct(
            *(
                candidate[name].alias(name)
                for name in ("kind", "start", "end", "certain")
            ),
            probability,
        )

    def spans(self, text: Column) -> Column:
        """Return the PII spans in the full text, sorted by start and then ``KINDS`` order. Null text has no spans.

        Each span has a ``kind``, a ``start`` and exclusive ``end`` in code points, a ``certain`` flag (identified
        by format alone), and a ``probability``. Spans flagged ``certain`` are always kept, even if they overlap.
        Spans accepted by the model are kept unless they are contained in another span.
        """
        threshold_map = F.create_map(
            *(F.lit(part) for entry in self.thresholds.items() for part in entry)
        )
        scored = F.transform(
            find_candidates(text.cast("string")),
            lambda candidate: self._judged(candidate),
        )
        accepted = F.filter(
            scored, lambda span: span.probability >= threshold_map[span.kind]
        )
        kinds = F.lit(list(KINDS))
        return _sort_spans(
            _drop_nested_spans(accepted),
            lambda span: span.start,
            lambda span: F.array_position(kinds, span.kind),
        )


def redact_spans(text: Column, spans: Column) -> Column:
    """Replace each span with a placeholder such as ``[EMAIL]``. Spans must be sorted; overlapping spans share one."""

    def replace_spans(spans: Column, max_ends: Column, utf32: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            # The decoder strips one leading BOM, so prepend one to preserve any BOM in the text itself.
            return F.decode(
                F.concat(
                    F.lit(_BYTE_ORDER_MARK), slice_bytes(utf32, 4 * start, 4 * end)
                ),
                "UTF-32",
            )

        def render_span(span: Column, i: Column) -> Column:
            placeholder = F.concat(F.lit("["), F.upper(span.kind), F.lit("]"))
            return F.when(
                span.start >= max_ends[i],
                F.concat(slice_text(max_ends[i], span.start), placeholder),
            )

        suffix = slice_text(F.element_at(max_ends, -1), F.length(text))
        return F.concat(F.array_join(F.transform(spans, render_span), ""), suffix)

    def redact_if_needed(spans: Column) -> Column:
        # UTF-32 is fixed-width, so the cost of a slice depends on its length rather than its offset.
        inputs = F.struct(
            _prefix_max_end(spans).alias("reach"),
            F.encode(text, "UTF-32").alias("wide"),
        )
        return F.when(
            F.size(spans) > 0,
            let(inputs, lambda x: replace_spans(spans, x.reach, x.wide)),
        ).otherwise(text)

    return let(spans, redact_if_needed)


def redact(docs: DataFrame, detector: Detector) -> DataFrame:
    """Redact PII in ``text``, preserving all rows and other columns. Null and PII-free texts are unchanged."""
    text = F.col("text").cast("string")
    return docs.withColumn("text", redact_spans(text, detector.spans(text)))
