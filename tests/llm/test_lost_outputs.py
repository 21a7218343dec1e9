"""Tests that recomputation is deterministic after executor loss (cached blocks and part of every shuffle's output)."""

import random

import pytest
from pyspark.sql import SparkSession

from tests.llm.corpora import apply_random_edits, numbered, random_text
from tillstream.llm import corpus
from tillstream.llm.line_chunks import remove_repeated_chunks
from tillstream.llm.packing import tokenize_and_split, pack
from tillstream.llm.repeats import remove_repeats
from tillstream.session import session_settings


def get_shuffle_statuses(spark: SparkSession) -> dict:
    """Return the map output tracker's status for each shuffle, keyed by shuffle id."""
    entries = (
        spark.sparkContext._jsc.sc().env().mapOutputTracker().shuffleStatuses().toList()
    )
    return {
        entry._1(): entry._2() for entry in map(entries.apply, range(entries.size()))
    }


def remove_first_map_output(shuffle) -> None:
    if outputs := [
        output for output in shuffle.mapStatuses()[:1] if output is not None
    ]:
        shuffle.removeMapOutput(0, outputs[0].location())


def packed(docs):
    return pack(tokenize_and_split(docs))


@pytest.mark.parametrize("operator", [packed, remove_repeated_chunks, remove_repeats])
def test_result_is_unchanged_after_executor_loss(spark, monkeypatch, operator):
    rng = random.Random(1)
    existing_shuffles = get_shuffle_statuses(spark)
    original = "\n".join(random_text(rng, 20) for _ in range(12))
    texts = [
        None,
        *(apply_random_edits(rng, original, num_edits) for num_edits in [0, 2] * 10),
    ]
    monkeypatch.setattr(corpus, "MAX_BROADCAST_ROWS", -1)

    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result_df = operator(numbered(spark, texts))
        before = result_df.collect()
        new_shuffles = [
            shuffle
            for shuffle_id, shuffle in get_shuffle_statuses(spark).items()
            if shuffle_id not in existing_shuffles
        ]
        for shuffle in new_shuffles:
            remove_first_map_output(shuffle)
        for cached_rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
            cached_rdd.unpersist(True)
        remaining_outputs = sum(
            shuffle.numAvailableMapOutputs() for shuffle in new_shuffles
        )
        after = result_df.collect()

    assert (
        sum(shuffle.numAvailableMapOutputs() for shuffle in new_shuffles)
        > remaining_outputs
    )
    assert sorted(map(repr, after)) == sorted(map(repr, before))
