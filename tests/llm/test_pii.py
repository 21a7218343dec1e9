"""All addresses, numbers and dates in these tests are synthetic."""

import hashlib
import random
import re
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_rows_equal
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_df,
    numbered,
    physical_plan,
    read_sample_texts,
    with_conflicting_columns,
)
from tillstream.llm import queries
from tillstream.llm.pii import boosting
from tillstream.llm.pii.detector import Detector, redact
from tillstream.llm.pii.examples import generate_synthetic_examples
from tillstream.llm.spans import prefix_scan


def extract_digits(value: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", value)]


def passes_luhn(value: str) -> bool:
    return (
        sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(extract_digits(value)[::-1])
        )
        % 10
        == 0
    )


RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        "[0-9]([ -]?[0-9])+",
        lambda value: 14 <= len(extract_digits(value)) <= 19 and passes_luhn(value),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 10 <= len(extract_digits(value)) <= 15,
    ),
}


def reference_rule_spans(text: str) -> list[tuple]:
    spans = []
    for kind, (pattern, is_valid) in RULES.items():
        spans += [
            (kind, *match.span())
            for match in re.finditer(pattern, text)
            if is_valid(match[0])
        ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def detector(spark):
    return Detector.fit(generate_synthetic_examples(spark))


def test_prefix_scan_accumulates_across_blocks(spark):
    arrays = [list(range(size)) for size in (0, 1, 4, 5, 23)]
    df = create_df(spark, [(values,) for values in arrays], "numbers array<int>")

    totals = df.select(prefix_scan(df.numbers, lambda acc, x: acc + x, block=4))

    assert_rows_equal(totals, [(list(accumulate(values)),) for values in arrays])


def test_trees_learn_feature_interaction_and_calibration_corrects_overconfidence(spark):
    rng = np.random.default_rng(1)
    features = rng.random((4000, 3))
    true_labels = (features[:, 0] > 0.3) ^ (features[:, 1] > 0.6)
    noisy_labels = true_labels ^ (rng.random(4000) < 0.1)
    trees = boosting.fit_trees(
        features[:3000], noisy_labels[:3000], np.ones(3000), count=15
    )
    holdout_df = create_df(
        spark, enumerate(features[3000:].tolist()), "at int, features array<double>"
    )

    margins = np.array(
        sorted(
            holdout_df.select(
                "at", boosting.margin(trees, holdout_df.features)
            ).collect()
        )
    )[:, 1]
    slope, intercept = boosting.fit_calibration(
        5 * margins, noisy_labels[3000:], np.ones(1000)
    )

    assert ((margins > 0) == true_labels[3000:]).mean() > 0.96
    assert boosting.sigmoid(slope * 5 * margins + intercept)[
        margins > 0
    ].mean() == pytest.approx(0.9, abs=0.04)


def test_rule_based_spans_match_regex_reference(spark, detector):
    rng = random.Random(2)
    fragments = [*"a1.@+- (_😀é\n", "10.", "255", "256", "007"]
    fragments += ["4111 1111 1111 1111", "x@y.org", "+44 20 7946 0958", "1.2.3.4"]
    texts = [
        "a@b.c_d@e.f",
        *("".join(rng.choices(fragments, k=25)) for _ in range(1500)),
    ]
    docs = numbered(spark, texts)

    spans_by_doc = dict(docs.select("doc_id", detector.spans(docs.text)).collect())

    for doc_id, text in enumerate(texts):
        assert [
            span[:3] for span in spans_by_doc[doc_id] if span.certain
        ] == reference_rule_spans(text), text


def test_redacts_pii_based_on_format_and_context(spark, detector):
    redactions = {
        "\ufeff😀 jo@example.org\ufeff, 192.0.2.7.": "\ufeff😀 [EMAIL]\ufeff, [IP].",
        "Write to jo.doe [at] example [dot] org today": "Write to [EMAIL] today",
        "Call 2025550143 or (202) 555-0188.": "Call [PHONE] or [PHONE].",
        "+1 (202) 555-0143 4111111111111111": "[PHONE] [CARD]",
        "Card: 4111 1111 1111 1112 expired": "Card: [CARD] expired",
        "She was born on 1984-03-12, SSN 078-05-1120.": "She was born on [BIRTH_DATE], SSN [NATIONAL_ID].",
        "Pay to DE89 3704 0044 0532 0130 00 from 2001:db8::8a2e:7334": "Pay to [IBAN] from [IP]",
        "root@192.0.2.7 left": "[EMAIL] left",
    }
    non_pii_texts = [
        "Order 2025550143 shipped on 1984-03-12 at 12:30:45.",
        "It came to 2353820953013748 in all, over 1990-2005.",
        "Version 2.0 of ISBN 9780306406157 costs 12 500 000 euros.",
    ]
    expected = [*redactions.values(), *non_pii_texts]

    assert_rows_equal(
        redact(numbered(spark, [*redactions, *non_pii_texts]), detector),
        enumerate(expected),
    )


def test_precision_and_recall_on_holdout_examples(spark, detector):
    examples = generate_synthetic_examples(spark, 1500, seed=99)
    rows = examples.select(
        "spans", detector.spans(examples.text).alias("found")
    ).collect()
    outcomes = [
        (bool(row.spans), bool(row.found))
        for row in rows
        if not any(span.certain for span in row.found)
    ]

    tp = outcomes.count((True, True))
    assert (
        tp / (tp + outcomes.count((True, False))) > 0.95
        and tp / (tp + outcomes.count((False, True))) > 0.95
    )


def test_redact_handles_edge_cases_and_large_texts(spark, detector):
    non_pii_texts = [
        *EDGE_CASE_TEXTS,
        "a" * 300_000 + "@",
        "7" * 300_000,
        "1 " * 100_000,
        "+1" + " " * 100_000,
    ]
    rows = [*enumerate(non_pii_texts), (None, "a"), (5, "a")]
    docs = with_conflicting_columns(
        create_df(
            spark, [*rows, (98, "é a@b.cd " * 20_000), (99, "a@b" + ".c" * 100_000)]
        )
    )

    redacted_df = redact(docs, detector)

    assert redacted_df.columns == docs.columns
    assert_rows_equal(
        redacted_df.select("doc_id", "text"),
        [*rows, (98, "é [EMAIL] " * 20_000), (99, "[EMAIL]")],
    )
    assert redact(create_df(spark, []), detector).collect() == []


def test_detector_save_load_round_trip(spark, detector, tmp_path):
    detector.save(spark, f"{tmp_path}/detector.json")

    assert Detector.load(spark, f"{tmp_path}/detector.json") == detector


def test_fit_raises_without_usable_examples(spark):
    with pytest.raises(ValueError):
        Detector.fit(
            generate_synthetic_examples(spark, 50).withColumn(
                "text", F.lit("nothing here")
            )
        )


def test_query_matches_regex_reference_without_udfs_or_shuffles(spark, sample_archive):
    expected = []
    for doc_id, text in read_sample_texts(sample_archive).items():
        spans = reference_rule_spans(text)
        digest = hashlib.sha256(
            ",".join("{}:{}:{}".format(*span) for span in spans).encode()
        ).hexdigest()
        expected.append(
            (
                doc_id,
                *([span[0] for span in spans].count(kind) for kind in RULES),
                digest,
            )
        )

    result_df = queries.personal_data(spark, sample_archive)

    assert not re.search("Python|Arrow|Pandas|Exchange", physical_plan(result_df))
    assert_rows_equal(result_df.drop("spans"), expected)
