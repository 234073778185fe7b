"""Word tokenization using built-in Spark functions."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    translate,
    when,
)

from coterie.llm.tasks import sanitize_text


def extract_lowercase_words(pattern: str, column: str = "text") -> Column:
    """Lowercase the text (A-Z only) and return all matches of ``pattern``."""
    text = sanitize_text(column)
    # lower() and translate() are equivalent for ASCII text, but lower() is many times faster.
    lowercased = when(octet_length(text) == length(text), lower(text)).otherwise(
        translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )
    return regexp_extract_all(lowercased, lit(pattern), 0)
