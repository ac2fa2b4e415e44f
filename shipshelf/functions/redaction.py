"""Redact secrets from text."""

from pyspark.sql import Column
from pyspark.sql.functions import regexp_replace, when

PLACEHOLDER = "[REDACTED]"

# (prefix, secret) regex pairs, applied in order.
SECRET_PATTERNS = (
    (r"://[^\s/@:]+:", r"[^\s/@]+(?=@)"),
    (r"(?i:password=|token=|secret=|bearer )", r"\S+"),
)


def redact(text: Column) -> Column:
    """Redact URL passwords and values that follow a secret prefix, leaving the rest of ``text`` unchanged."""
    redacted = text
    for prefix_pattern, secret_pattern in SECRET_PATTERNS:
        redacted = regexp_replace(
            redacted, f"({prefix_pattern}){secret_pattern}", f"$1{PLACEHOLDER}"
        )
    return when(_may_contain_secret(text), redacted).otherwise(text)


def _may_contain_secret(text: Column) -> Column:
    """Apply a cheap pre-filter that rules out most lines but never misses a match of ``SECRET_PATTERNS``."""
    return text.contains("@") | text.contains("=") | text.rlike("(?i)bearer ")
