"""Regex-based generators of candidate PII spans.

Every pattern runs in linear time without stack growth on any input: quantifiers are bounded or possessive, and
a lookbehind prevents retrying the match at every character of a long word or number.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillstream.llm.pii.checks import is_card_number, is_ip_address, is_phone_number
from tillstream.llm.spans import let, prefix_scan

KINDS = ("email", "ip", "card", "phone", "iban", "national_id", "birth_date")
CONTEXT_CHARS = 32


class CandidateGenerator(NamedTuple):
    """Generates the leftmost, non-overlapping matches of a pattern in texts that pass the ``sign`` prefilter.

    If a validation ``rule`` is set, matches that pass it are marked ``certain`` and the rest are dropped.
    Otherwise, every match is scored by the model.
    """

    kind: str
    sign: str
    pattern: str
    rule: Callable[[Column], Column] | None = None


_PREFILTERS = {
    "at": lambda text: text.contains("@"),
    "digit": lambda text: text.rlike("[0-9]"),
    "spelt_at": lambda text: text.rlike(r"[\[( ](?i:at[\])]|dot )"),
}

_LOCAL_PART_CHAR = "[A-Za-z0-9._%+-]"
_DOMAIN_LABEL_CHAR = "[A-Za-z0-9-]"
GENERATORS = (
    CandidateGenerator(
        "email",
        "at",
        rf"(?:\G|(?<!{_LOCAL_PART_CHAR})){_LOCAL_PART_CHAR}++@{_DOMAIN_LABEL_CHAR}++(?:\.{_DOMAIN_LABEL_CHAR}++)++",
        F.isnotnull,
    ),
    CandidateGenerator(
        "ip", "digit", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", is_ip_address
    ),
    CandidateGenerator("card", "digit", "[0-9](?:[ -]?[0-9])++", is_card_number),
    CandidateGenerator("phone", "digit", r"\+[0-9][ ().0-9-]+[0-9]", is_phone_number),
    CandidateGenerator(
        "email",
        "spelt_at",
        rf"(?i)(?<!{_LOCAL_PART_CHAR}){_LOCAL_PART_CHAR}{{1,64}}+(?: ?[\[(]at[\])] ?| at ){_DOMAIN_LABEL_CHAR}{{1,63}}+"
        rf"(?:(?: ?[\[(]dot[\])] ?| dot |\.){_DOMAIN_LABEL_CHAR}{{1,63}}+){{1,4}}+",
    ),
    CandidateGenerator(
        "ip",
        "digit",
        r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}+:){2,7}[0-9A-Fa-f]{1,4}+(?![\w:])",
    ),
    CandidateGenerator(
        "card",
        "digit",
        r"(?<!\w)\d{4}(?:\d{8,15}|([ .-])\d{4,6}\1\d{4,5}(?:\1\d{1,4})?)(?!\w)",
    ),
    CandidateGenerator(
        "phone",
        "digit",
        r"(?=[+(\d])(?<![\w+])(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,5}\) ?|\d{2,5}[ ./-]?)\d{2,4}([ .-]?)\d{2,4}"
        r"(?:\1\d{2,4}){0,2}(?!\w)",
    ),
    CandidateGenerator(
        "iban", "digit", r"(?<!\w)[A-Z]{2}\d\d(?: ?[A-Z\d]{4}){2,7}(?: ?\d{1,3})?(?!\w)"
    ),
    CandidateGenerator(
        "national_id", "digit", r"(?<![\w-])\d{3}([ -]?)\d\d\1\d{4}(?![\w-])"
    ),
    CandidateGenerator(
        "birth_date",
        "digit",
        r"(?<!\w)(?:\d{4}-\d\d-\d\d|\d\d?([./])\d\d?\1\d{4})(?!\w)",
    ),
)


def _find_matches(generator: CandidateGenerator, text: Column) -> Column:
    """Return the generator's matches. Spark does not report offsets, so they are summed from match and gap lengths."""

    def build_spans(matches: Column, gaps: Column) -> Column:
        segment_lengths = F.transform(
            matches, lambda value, index: F.length(gaps[index]) + F.length(value)
        )
        return F.transform(
            prefix_scan(segment_lengths, lambda acc, length: acc + length),
            lambda end, index: F.struct(
                (end - F.length(matches[index])).alias("start"),
                end.alias("end"),
                F.lit(generator.kind).alias("kind"),
                F.lit(generator.rule is not None).alias("certain"),
                matches[index].alias("value"),
                F.right(gaps[index], F.lit(CONTEXT_CHARS)).alias("before"),
                F.left(gaps[index + 1], F.lit(CONTEXT_CHARS)).alias("after"),
            ),
        )

    def build_spans_if_matched(matches: Column) -> Column:
        spans = let(
            F.split(text, generator.pattern), lambda gaps: build_spans(matches, gaps)
        )
        return F.when(F.size(matches) > 0, spans).otherwise(F.array())

    spans = let(
        F.regexp_extract_all(text, F.lit(generator.pattern), 0), build_spans_if_matched
    )
    return (
        F.filter(spans, lambda candidate: generator.rule(candidate["value"]))
        if generator.rule
        else spans
    )


def find_candidates(text: Column) -> Column:
    """Return the candidate spans from all generators. A null text yields no candidates.

    Each candidate has a ``start`` and an exclusive ``end`` in code points, a ``kind``, a ``certain`` flag,
    its ``value``, and the context ``before`` and ``after`` it, truncated at the generator's adjacent matches.
    """

    def find_with_prefilter(prefilter: str, text: Column) -> Column:
        spans = [
            _find_matches(generator, text)
            for generator in GENERATORS
            if generator.sign == prefilter
        ]
        return F.when(_PREFILTERS[prefilter](text), F.concat(*spans)).otherwise(
            F.array()
        )

    return let(
        text,
        lambda text: F.concat(
            *(find_with_prefilter(prefilter, text) for prefilter in _PREFILTERS)
        ),
    )
