"""Format and context features used to score PII candidates."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillstream.llm.pii.candidates import KINDS
from tillstream.llm.pii.checks import extract_digits, passes_iban_check, passes_luhn

# English, French, German and Spanish keywords that typically precede each kind of PII.
PII_CONTEXT_KEYWORDS = {
    "email": "e-?mail|mail|write|contact|courriel|kontakt|correo",
    "ip": "ip|ipv6|address|host|client|adresse|dirección",
    "card": "card|visa|mastercard|amex|credit|debit|carte|karte|kreditkarte|tarjeta",
    "phone": "phone|telephone|tel|call|mobile|cell|fax|téléphone|appelez|telefon|handy|teléfono|móvil",
    "iban": "iban|account|bank|transfer|compte|konto|cuenta",
    "national_id": "ssn|social security|tax id|passport|passeport|ausweis|pasaporte",
    "birth_date": "born|birth|birthday|dob|née?|naissance|geboren|geburtsdatum|nacid[oa]|nacimiento",
}
# Keywords that precede a non-personal reference number, and units that follow a quantity.
REFERENCE_KEYWORDS = (
    "order|invoice|serial|isbn|sku|part|item|tracking|ticket|ref|reference|version|build|batch|total|"
    "commande|facture|bestellung|rechnung|pedido|factura"
)
UNITS = "usd|eur|euros?|dollars?|km|kg|bytes|people|units|times|[€$%]"

# Regexes for match-count features and boolean format features.
_COUNT_PATTERNS = (
    "[0-9]",
    "[A-Za-z]",
    "[0-9]+",
    " ",
    "-",
    r"\.",
    ":",
    "/",
    r"[(\[]",
    r"(?i)\bdot\b",
)
_FORMAT_PATTERNS = (
    r"^\+",
    "::",
    r"^\d{3}[ -]\d\d[ -]\d{4}$",
    r"\d{3}\)?[ .-]\d{3}[ .-]\d{4}$",
    r"^(?:19|20)\d\d\D|\D(?:19|20)\d\d$",
    r"^\d{1,3}(?:[ .]\d{1,3})+$",
    r"(?i)\W(?:com|org|net|edu|gov|de|fr|es|uk)$",
)


def _has_preceding_keyword(before: Column, keywords: str) -> Column:
    """Check whether any keyword appears in the last three words of ``before``."""
    return before.rlike(rf"(?iU)\b(?:{keywords})(?:\W+\p{{L}}+){{0,2}}\W*$")


def features(candidate: Column) -> Column:
    """Build the feature vector as an array of doubles. Order matters: trees reference features by index."""
    kind, value, before, after = (
        candidate[name] for name in ("kind", "value", "before", "after")
    )
    has_pii_keyword = F.coalesce(
        *(
            F.when(kind == name, _has_preceding_keyword(before, keywords))
            for name, keywords in PII_CONTEXT_KEYWORDS.items()
        )
    )
    format_features = [
        F.length(value),
        F.ascii(extract_digits(value)),
        (kind == "card") & passes_luhn(value)
        | (kind == "iban") & passes_iban_check(value),
        *(F.regexp_count(value, F.lit(pattern)) for pattern in _COUNT_PATTERNS),
        *(value.rlike(pattern) for pattern in _FORMAT_PATTERNS),
    ]
    context_features = [
        has_pii_keyword,
        _has_preceding_keyword(before, REFERENCE_KEYWORDS),
        after.rlike(rf"(?i)^ ?(?:{UNITS})(?!\w)"),
        before.rlike(r"\d[.,:/-]$") | after.rlike(r"^[.,:/-]\d"),
    ]
    return F.array(
        *(
            feature.cast("double")
            for feature in (
                *(kind == name for name in KINDS),
                *format_features,
                *context_features,
            )
        )
    )
