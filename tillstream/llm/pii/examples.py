"""Synthetic sentences with labelled PII and hard negatives, for training when no annotated data is available.

All values are randomly generated from masks; none is taken from a real person.
"""

import json
import random
import string
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.llm.pii.features import PII_CONTEXT_KEYWORDS, REFERENCE_KEYWORDS


class ValueFormat(NamedTuple):
    """Value masks for one PII kind. Each ``_ALPHABETS`` key in a mask is a placeholder for a random character.

    ``telling`` values are PII unless preceded by a reference keyword such as "invoice". ``vague`` values
    are PII only when preceded by a PII context keyword. ``harmless`` values are never PII.
    """

    kind: str
    telling: tuple[str, ...] = ()
    vague: tuple[str, ...] = ()
    harmless: tuple[str, ...] = ()


_ALPHABETS = {
    "#": string.digits,
    "%": "23456789",
    "~": "0123456789abcdef",
    "^": string.ascii_uppercase,
}
_WORD, _LUHN_DIGIT, _IBAN_DIGITS = "*", "!", "??"
FORMATS = (
    ValueFormat(
        "email",
        telling=(
            "* [at] * [dot] com",
            "*.*(at)*.org",
            "*##[at]*[dot]de",
            "* at * dot net",
            "* (at) * (dot) * (dot) *",
        ),
        vague=("*.* at *.com", "* at *.org"),
        harmless=("* at *.*", "* at #.##", "* at * dot *"),
    ),
    ValueFormat(
        "ip",
        telling=(
            "2001:db8:~~~~:~~~:~~~~:~~:~~~~:~~~~",
            "2001:db8::~~~:~~~~",
            "fe80::~~~~:~~~:~~~~:~~~~",
            "2~~~:~~::#",
        ),
        harmless=("1#:3#:4#", "#:0#:2#", "#:#:#", "##:##:##:##", "#:##:###"),
    ),
    ValueFormat(
        "card",
        telling=(
            "4###########!",
            "4##############!",
            "5##############!",
            "4### #### #### ###!",
            "5###.####.####.###!",
            "6###-####-####-###!",
            "37## ###### ####!",
        ),
        vague=(
            "4###############",
            "5### #### #### ####",
            "################",
            "4###-####-####-####",
        ),
        harmless=(
            "978##########",
            "1############",
            "############",
            "19## 19## 20## 20##",
            "0#################",
        ),
    ),
    ValueFormat(
        "phone",
        telling=(
            "(%##) %##-####",
            "%##-%##-####",
            "%##.%##.####",
            "+1 (%##) %##-####",
            "+## ### #######",
            "0% ## ## ## ##",
            "0%# #### ####",
            "(0%##) ######",
            "0%##/#######",
        ),
        vague=("%#########", "0##########", "%## ### ###", "%##-####", "%#######"),
        harmless=(
            "%#####",
            "19##-20##",
            "##.###.###",
            "## ### ###",
            "1##.##.1##.##",
            "##.1##.2##.1##",
            "####.####",
        ),
    ),
    ValueFormat(
        "iban",
        telling=(
            "DE?? #### #### #### #### ##",
            "GB??^^^^##############",
            "ES?? #### #### #### #### ####",
        ),
        vague=("FR## #### #### #### #### #### ###", "DE####################"),
        harmless=("^^##^^##^#^#", "^^##########", "^^## ^^^^ ^^^^"),
    ),
    ValueFormat(
        "national_id", telling=("###-##-####",), vague=("#########", "### ## ####")
    ),
    ValueFormat(
        "birth_date",
        vague=("19##-0%-1#", "2#.0%.19##", "%/1#/19##", "1#/0%/20##", "20##-1#-2#"),
    ),
)
_FILLER_WORDS = (
    "the of and to in is was for with on de la le et der die und el en que".split()
)
_CONNECTORS = (" ", ": ", " is ", " number ", " no. ", " on ", " me at ", "=")


def _random_word(rng: random.Random) -> str:
    return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(4, 9)))


def _fill_mask(mask: str, rng: random.Random) -> str:
    value = "".join(
        _random_word(rng) if char == _WORD else rng.choice(_ALPHABETS.get(char, char))
        for char in mask
    )
    if _LUHN_DIGIT in value:
        digits = [int(digit) for digit in reversed(value) if digit.isdigit()]
        total = sum(sum(divmod(2 * digit, 10)) for digit in digits[::2]) + sum(
            digits[1::2]
        )
        return value.replace(_LUHN_DIGIT, str(-total % 10))
    if _IBAN_DIGITS in value:
        number = "".join(
            str(int(char, 36)) for char in f"{value[4:]}{value[:2]}00" if char != " "
        )
        return value.replace(_IBAN_DIGITS, f"{98 - int(number) % 97:02}")
    return value


def _random_text(rng: random.Random) -> str:
    return " ".join(
        rng.choice([_random_word(rng), rng.choice(_FILLER_WORDS)])
        for _ in range(rng.randint(0, 6))
    )


def _generate_example(rng: random.Random) -> dict:
    fmt = rng.choice(FORMATS)
    mask = rng.choice(fmt.telling + fmt.vague + fmt.harmless)
    keywords = rng.choice(
        ["", "", REFERENCE_KEYWORDS]
        + [PII_CONTEXT_KEYWORDS[fmt.kind]] * (mask not in fmt.harmless)
    )
    context = (
        rng.choice(keywords.split("|")).replace("?", "") + rng.choice(_CONNECTORS)
        if keywords
        else ""
    )
    is_pii = (
        keywords == PII_CONTEXT_KEYWORDS[fmt.kind]
        or mask in fmt.telling
        and not keywords
    )
    prefix = f"{_random_text(rng)} {rng.choice([context, context.capitalize()])}"
    value = _fill_mask(mask, rng)
    suffix = rng.choice(
        [" ", " ", ". ", ", ", "\n"] + [" euros ", " km "] * (not is_pii)
    )
    spans = [
        {"kind": fmt.kind, "start": len(prefix), "end": len(prefix + value)}
    ] * is_pii
    return {"text": prefix + value + suffix + _random_text(rng), "spans": spans}


def generate_synthetic_examples(
    spark: SparkSession, count: int = 6000, seed: int = 0
) -> DataFrame:
    """Generate ``count`` rows of ``text`` with labelled PII ``spans``. Deterministic for a given seed."""
    rng = random.Random(seed)
    rows_json = json.dumps([_generate_example(rng) for _ in range(count)])
    schema = "array<struct<text: string, spans: array<struct<kind: string, start: int, end: int>>>>"
    return spark.range(1, numPartitions=1).select(
        F.inline(F.from_json(F.lit(rows_json), schema))
    )
