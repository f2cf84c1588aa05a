"""Text normalization. Only the space character is trimmed; tabs and non-breaking spaces are preserved."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.schema import UNKNOWN

# Maps each base letter to its accented uppercase variants.
ACCENTS = {
    "A": "ÁÀÂÃÄ",
    "E": "ÉÈÊË",
    "I": "ÍÌÎÏ",
    "O": "ÓÒÔÕÖ",
    "U": "ÚÙÛÜ",
    "C": "Ç",
    "N": "Ñ",
}
COMBINING_MARKS = r"[\x{0300}-\x{036F}]"


def is_blank(text: Column | str) -> Column:
    """Return true if the string is null, empty or contains only spaces."""
    return F.coalesce(F.trim(text) == "", F.lit(True))


def clean_text(text: Column | str) -> Column:
    """Trim leading and trailing spaces, replacing null or blank values with ``UNKNOWN``."""
    trimmed = F.trim(text)
    return F.when(trimmed != "", trimmed).otherwise(UNKNOWN)


def clean_upper(text: Column | str) -> Column:
    """Apply ``clean_text`` and convert to uppercase, preserving accents."""
    return F.upper(clean_text(text))


def fold_accents(text: Column | str) -> Column:
    """Normalize like ``clean_upper`` and strip accents, whether precomposed or combining marks."""
    without_marks = F.regexp_replace(F.upper(text), COMBINING_MARKS, "")
    base_letters = "".join(
        letter * len(accented) for letter, accented in ACCENTS.items()
    )
    return clean_text(
        F.translate(without_marks, "".join(ACCENTS.values()), base_letters)
    )
