"""JVM-side text expressions over message content (no Python in the hot path)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A web address: lower-case http:// or https:// followed by one or more
# characters up to the next space, tab, newline, vertical tab, form feed or
# carriage return (Java's \S is exactly the complement of those six).
FIRST_URL_PATTERN = r"https?://\S+"


def phrase_count(content: Column, phrase: str | Column) -> Column:
    """Non-overlapping, left-to-right occurrences of ``phrase`` in ``lower(content)``.

    The phrase is literal (no regex, no word boundaries) and is not itself
    lower-cased; markup is counted too. NULL content counts 0. Both lengths
    are taken after lower-casing, since lower-casing can change the length
    of a string (for example the dotted capital I).
    """
    phrase_col = F.lit(phrase) if isinstance(phrase, str) else phrase
    if isinstance(phrase, str) and phrase == "":
        raise ValueError("phrase must not be empty")
    text = F.lower(content)
    removed = F.length(text) - F.length(F.replace(text, phrase_col))
    count = F.when(F.length(phrase_col) > 0, F.try_divide(removed, F.length(phrase_col)).cast("bigint"))
    return F.coalesce(count, F.lit(0).cast("bigint"))


def first_url(content: Column) -> Column:
    """The first http:// or https:// run in ``content``; NULL when there is none."""
    return F.regexp_substr(content, F.lit(FIRST_URL_PATTERN))
