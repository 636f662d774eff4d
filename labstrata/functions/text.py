"""Cleaning functions and predicates for free text."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    replace,
    translate,
    trim,
    when,
)

# Unicode whitespace and the four ASCII separator controls, as the body of a regex character class.
WHITE_SPACE = r"\p{IsWhite_Space}\x1c-\x1f"

# Characters allowed in a qualitative result, in addition to whitespace.
QUALITATIVE_CHARACTERS = r"a-zA-Záéíóúãõç\-+*~"

# Portuguese and Spanish accented letters and their ASCII equivalents.
ACCENTED_LETTERS = "áàâãäéèêëíìîïóòôõöúùûüçñ"
UNACCENTED_LETTERS = "aaaaaeeeeiiiiooooouuuucn"


def is_full_match(text: Column, pattern: str) -> Column:
    """Return whether the entire text matches; unlike `$`, this doesn't ignore a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def extract_first_group(text: Column, pattern: str) -> Column:
    """Return the first capture group if the entire text matches, otherwise null."""
    return empty_to_null(regexp_extract(text, rf"\A(?:{pattern})\z", 1))


def empty_to_null(text: Column) -> Column:
    """Convert empty strings to null."""
    return nullif(text, lit(""))


def is_filled(text: Column) -> Column:
    """Return whether the text is neither null nor empty. Never returns null."""
    return text.isNotNull() & (text != "")


def has_words(text: Column) -> Column:
    """Return whether the text contains a non-whitespace character. Never returns null."""
    starts_with_visible_ascii = (text >= "!") & (text < "~")
    return text.isNotNull() & (
        starts_with_visible_ascii | text.rlike(f"[^{WHITE_SPACE}]")
    )


def clean_text(text: Column) -> Column:
    """Lowercase the text, collapse consecutive whitespace into one space, and trim.

    An empty string becomes null and a whitespace-only string becomes empty, so the two remain
    distinguishable in rejected rows. Most results are plain numbers, and passing those through
    unchanged halves the cost.
    """
    normalized = trim(regexp_replace(lower(text), f"[{WHITE_SPACE}]+", " "))
    return when(is_full_match(text, "[0-9,.]++"), text).when(text != "", normalized)


def mask_placeholder(text: Column, placeholder: str, mask: str) -> Column:
    """Replace every occurrence of the placeholder, left to right and case-sensitively."""
    return replace(text, lit(placeholder), lit(mask))


def is_qualitative(text: Column, characters: str = QUALITATIVE_CHARACTERS) -> Column:
    """Whether a result is worded, such as `não detectado` or `++`, rather than measured."""
    return is_full_match(text, f"[{characters}{WHITE_SPACE}]++")


def normalize_for_matching(text: Column) -> Column:
    """Trim and lowercase IDs and names so that matching ignores case and surrounding spaces."""
    return lower(trim(text))


def fold_accents(text: Column) -> Column:
    """Remove accents (precomposed or combining) and invisible characters from lowercase text."""
    return translate(
        regexp_replace(text, r"[\p{M}\p{Cf}]", ""), ACCENTED_LETTERS, UNACCENTED_LETTERS
    )
