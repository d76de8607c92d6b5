"""Helpers for cleaning and splitting free text."""

from collections.abc import Iterable, Mapping

from ticketloom.functions.expressions import text_literal

# Unicode space separators (category Zs). Excludes tabs and line breaks.
_SPACE_CODES = (0x20, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x202F, 0x205F, 0x3000)
SPACES = "".join(map(chr, _SPACE_CODES))


def trimmed(text: str) -> str:
    """Strip leading and trailing Unicode spaces. ASCII text uses the much faster plain ``trim``."""
    return f"if(octet_length({text}) = length({text}), trim({text}), btrim({text}, '{SPACES}'))"


def normalised(text: str) -> str:
    """Trim and lowercase ``text`` for use as a join key, preserving accents."""
    return f"lower({trimmed(text)})"


def split_tags(tags: str) -> str:
    """Split a comma-separated tag list, preserving whitespace and empty elements."""
    return f"split({tags}, ',', -1)"


def split_and_trim_tags(tags: str) -> str:
    """Split a tag list and trim each element."""
    return f"transform({split_tags(tags)}, piece -> {trimmed('piece')})"


def topics(tags: str) -> str:
    """Return the distinct, trimmed, non-empty tags in a tag list."""
    return f"array_remove(array_distinct({split_and_trim_tags(tags)}), '')"


def main_topic(tags: str) -> str:
    """Return the trimmed first tag in a tag list, or null if it is empty."""
    first_tag = f"substring_index({tags}, ',', 1)"
    return f"nullif({trimmed(first_tag)}, '')"


def concat_distinct_names(name: str) -> str:
    """Aggregate distinct non-null names into a sorted, pipe-delimited string, or null if none."""
    return f"if(count({name}) > 0, array_join(sort_array(collect_set({name})), ' | '), NULL)"


def map_first_keyword(text: str, mapping: Mapping[str, str]) -> str:
    """Return the value for the first key in ``mapping`` that is a substring of ``text``, or null.

    A single regex tries the keywords in order. A ``CASE`` with one branch per keyword would quickly
    make the generated code too large for the JVM to compile.
    """
    if not mapping:
        return "CAST(NULL AS STRING)"
    keywords = [
        "".join(rf"\x{{{ord(char):x}}}" for char in keyword) for keyword in mapping
    ]
    prefix_pattern = "|".join(f".*?(?={keyword})" for keyword in keywords)
    pattern = f"(?s)^(?:{prefix_pattern})({'|'.join(keywords)})"
    entries = ", ".join(
        text_literal(part) for entry in mapping.items() for part in entry
    )
    return f"try_element_at(map({entries}), regexp_extract({text}, {text_literal(pattern)}))"


def in_domains(email: str, domains: Iterable[str]) -> str:
    """Check whether a normalised email belongs to one of ``domains``, excluding subdomains."""
    conditions = [
        f"endswith({email}, {text_literal('@' + domain.lower())})" for domain in domains
    ]
    return f"({' OR '.join(conditions) or 'false'})"
