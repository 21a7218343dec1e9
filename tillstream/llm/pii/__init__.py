"""PII detection and redaction using only built-in Spark functions.

Generators extract candidate spans that may overlap (``candidates``), boosted trees score them by format and
context (``features``, ``boosting``), and calibrated thresholds select the spans to redact (``detector``).
"""
