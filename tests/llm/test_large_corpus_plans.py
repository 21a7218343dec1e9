"""Tests for large-corpus query plans, with broadcast joins disabled and every repeated key treated as skewed."""

import random

import pytest

from tests.comparing import assert_rows_equal
from tests.llm import test_line_chunks, test_near_duplicates, test_repeats
from tests.llm.corpora import apply_random_edits, numbered, random_text
from tillstream.llm import corpus
from tillstream.llm.line_chunks import remove_repeated_chunks
from tillstream.llm.near_duplicates import drop_near_duplicates
from tillstream.llm.repeats import remove_repeats
from tillstream.operators import skew
from tillstream.session import session_settings


@pytest.fixture(autouse=True)
def without_broadcasts(spark, monkeypatch):
    monkeypatch.setattr(corpus, "MAX_BROADCAST_ROWS", -1)
    monkeypatch.setattr(skew.broadcast_if_small, "__defaults__", (-1,))
    monkeypatch.setitem(skew.join_lookup.__kwdefaults__, "max_broadcast_rows", -1)
    monkeypatch.setitem(skew.join_lookup.__kwdefaults__, "rows_per_task", 3)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    original = "\n".join(random_text(rng, 20) for _ in range(12))
    copies = [apply_random_edits(rng, original, num_edits) for num_edits in [0, 2] * 20]
    return rng.sample(
        [*copies, *(random_text(rng, count) for count in range(20)), None], 61
    )


def test_near_dedup_matches_reference(spark, texts):
    groups = test_near_duplicates.reference_duplicate_groups(dict(enumerate(texts)), 80)

    assert_rows_equal(
        drop_near_duplicates(numbered(spark, texts)),
        [
            (doc_id, texts[doc_id])
            for doc_id, *_, is_canonical in groups
            if is_canonical
        ],
    )


def test_line_dedup_matches_reference(spark, texts):
    assert_rows_equal(
        remove_repeated_chunks(numbered(spark, texts)),
        test_line_chunks.reference_line_dedup(dict(enumerate(texts))),
    )


def test_substring_dedup_matches_reference(spark, texts):
    assert test_repeats.collect_results(
        remove_repeats(numbered(spark, texts))
    ) == test_repeats.reference_substring_dedup(texts, 400)
