"""Text normalisation and parsing for payment descriptions and review replies."""

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    expr,
    lit,
    lower,
    pandas_udf,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    when,
)

PHRASE_LENGTH = 50

# Text containing only Latin, Cyrillic, common punctuation and the numero sign is already NFC.
_MAYBE_NON_NFC_PATTERN = r"[^\x{0}-\x{2FF}\x{400}-\x{482}\x{2010}-\x{2027}\x{2116}]"

# Russian "yes" and "no", as used in review replies.
YES_WORD, NO_WORD = "да", "нет"

# Matches a reply up to and including its first yes/no word. Group 1 is yes; group 2 is no.
_ANSWER_PREFIX_PATTERN = (
    rf"(?siu)\A(?:.*?\P{{L}})??(?:({YES_WORD})|({NO_WORD}))(?!\p{{L}})[\s\p{{P}}]*"
)


def phrase(description: str = "description", length: int = PHRASE_LENGTH) -> Column:
    """Truncate a description to ``length`` code points for use in keyword lists."""
    return expr(f"left({description}, {length})")


def normalize_nfc(text: str) -> Column:
    """Convert text to Unicode NFC. Only values that could change are sent to the Python UDF."""

    @pandas_udf("string")
    def to_nfc(values: pd.Series) -> pd.Series:
        return values.astype("string").str.normalize("NFC")

    text_col = expr(text)
    return coalesce(
        to_nfc(when(text_col.rlike(_MAYBE_NON_NFC_PATTERN), text_col)), text_col
    )


def words(text: Column, min_length: int = 1) -> Column:
    """Extract lowercase words (maximal runs of Unicode letters), preserving order."""
    return regexp_extract_all(lower(text), lit(rf"\p{{L}}{{{min_length},}}"), 0)


def template(description: str = "description") -> Column:
    """Normalise a full description to its lowercase words; null becomes an empty string.

    Strips invoice numbers, punctuation and extra whitespace so similar payments share a template.
    """
    return expr(
        rf"trim(regexp_replace(lower(coalesce({description}, '')), r'[^\p{{L}}\p{{M}}]+', ' '))"
    )


def verdict(reply: str = "reply") -> Column:
    """Classify a reply as YES or NO by its first yes/no word, or UNCLEAR if it has none."""
    return (
        when(regexp_extract(reply, _ANSWER_PREFIX_PATTERN, 1) != "", "YES")
        .when(regexp_extract(reply, _ANSWER_PREFIX_PATTERN, 2) != "", "NO")
        .otherwise("UNCLEAR")
    )


def reason(reply: str = "reply") -> Column:
    """Return the text after the first yes/no word, or the whole reply if it has none."""
    return regexp_replace(reply, _ANSWER_PREFIX_PATTERN, "")
