"""Helpers for standardising staff-entered names. Inputs must already be normalised."""

import unicodedata

from ticketloom.functions.expressions import text_literal
from ticketloom.functions.text import trimmed

# Title prefixes used by staff, each with an optional full stop.
_TITLE_PATTERN = "^(mr|mrs|dr)[.]? +"

# For fuzzy matching: additional titles, and the "family" suffix that denotes a household.
_NAME_AFFIX_PATTERN = "^(mr|mrs|ms|miss|dr|prof)[.]? +| +family$"

# Maps accented Latin, Greek and Cyrillic letters to their base letters.
_UNACCENTED_LETTERS = {
    letter: unicodedata.normalize("NFD", letter)[0]
    for letter in map(chr, range(0xC0, 0x500))
    if letter.islower() and not unicodedata.is_normalized("NFD", letter)
}
_COMBINING_MARK = text_literal(r"\p{M}")
_WORD = text_literal(r"[\p{L}\p{N}]+")


def has_title(name: str) -> str:
    """Check whether the name starts with a title."""
    return f"{name} RLIKE '{_TITLE_PATTERN}'"


def strip_title(name: str) -> str:
    """Remove one leading title from the name."""
    return f"regexp_replace({name}, '{_TITLE_PATTERN}', '')"


def given_name_first(name: str) -> str:
    """Reorder ``lund, ana`` to ``ana lund``. Only applies to names with exactly one comma."""
    surname = trimmed(f"substring_index({name}, ',', 1)")
    given_name = trimmed(f"substring_index({name}, ',', -1)")
    return f"if(regexp_count({name}, ',') = 1, concat({given_name}, ' ', {surname}), {name})"


def name_words(name: str) -> str:
    """Tokenise a name for fuzzy matching: given name first, with titles and accents removed."""
    stripped = f"regexp_replace({name}, '{_NAME_AFFIX_PATTERN}', '')"
    ordered = f"regexp_replace({stripped}, '^([^,]*),([^,]*)$', '$2 $1')"
    accented = "".join(_UNACCENTED_LETTERS)
    plain = "".join(_UNACCENTED_LETTERS.values())
    folded = f"translate(regexp_replace({ordered}, {_COMBINING_MARK}, ''), '{accented}', '{plain}')"
    return f"regexp_extract_all({folded}, {_WORD}, 0)"
