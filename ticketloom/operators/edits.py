"""Find all string pairs at Damerau-Levenshtein distance 1 using an equi-join on blocking keys.

An edit inserts, deletes or substitutes one character, or transposes two adjacent characters. A
reference string is keyed by its full value and by the prefix and suffix around each character. A
query string generates keys for every string reachable by one edit. Strings that share a key are
equal or one edit apart, so even for short strings the join produces few false candidates.

Generating these keys is quadratic in string length, so long reference strings are split into
segments instead. An edit is confined to a gap of one segment plus the next character, which leaves
the prefix and suffix around that gap unchanged.
"""

from pyspark.sql import DataFrame

from ticketloom.operators.joins import LookupSkew, join_lookup
from ticketloom.sources.scratch import written

# Reference strings longer than _LONG characters are split into at most _SEGMENTS segments.
_LONG, _SEGMENTS = 128, 64


def one_edit_pairs(
    queries: DataFrame, references: DataFrame, left: str, right: str
) -> DataFrame:
    """Join rows where ``queries[left]`` and ``references[right]`` differ by exactly one edit.

    Both inputs should be deduplicated, with few rows per string. Null and empty strings never match.
    """
    return (
        candidate_pairs(queries, references, left, right)
        .filter(is_one_edit(left, right))
        .distinct()
    )


def candidate_pairs(
    queries: DataFrame, references: DataFrame, left: str, right: str
) -> DataFrame:
    """Generate candidate pairs for ``one_edit_pairs``, with one row per shared blocking key."""
    prefix = f"left({left}, _at)"
    transposed = f"reverse(substring({left}, _at + 1, 2))"
    query_key_exprs = [
        f"xxhash64({prefix}, _at, substring({left}, _at + 2))",
        f"xxhash64({prefix}, _at, substring({left}, _at + 1))",
        f"xxhash64(concat({prefix}, substring({left}, _at + 2)))",
        f"xxhash64(concat({prefix}, {transposed}, substring({left}, _at + 3)))",
    ]
    candidate_lengths = f"explode(sequence(length({left}) - 1, length({left}) + 1))"
    query_keys = written(
        _edit_keys(queries, left, _LONG + 1, query_key_exprs).union(
            _gap_keys(queries, left, candidate_lengths)
        )
    )

    wildcard_key = f"xxhash64(left({right}, _at), _at, substring({right}, _at + 2))"
    ref_key_exprs = [f"if(_at < length({right}), {wildcard_key}, xxhash64({right}))"]
    ref_keys = _edit_keys(references, right, _LONG, ref_key_exprs).union(
        _gap_keys(references, right, f"length({right})")
    )
    return join_lookup(
        ref_keys,
        query_keys,
        ["_key"],
        right,
        how="inner",
        profile=ref_keys,
        repeats=LookupSkew(query_keys, left),
    ).select(*queries.columns, *references.columns)


def is_one_edit(left: str, right: str) -> str:
    """Return a SQL predicate testing whether two string expressions differ by exactly one edit."""
    mismatches = f"zip_with(split({left}, ''), split({right}, ''), (x, y) -> x != y)"
    first_mismatch = f"int(array_position({mismatches}, true))"
    transposed = f"overlay({left} PLACING reverse(substring({left}, {first_mismatch}, 2)) FROM {first_mismatch})"
    return (
        f"CASE levenshtein({left}, {right}, 2) "
        f"WHEN 1 THEN true WHEN 2 THEN {transposed} = {right} ELSE false END"
    )


def _edit_keys(
    df: DataFrame, column: str, max_length: int, key_exprs: list[str]
) -> DataFrame:
    """Generate one row per key expression and offset ``_at``, from 0 to the string length."""
    return (
        df.filter(f"length({column}) BETWEEN 1 AND {max_length}")
        .selectExpr("*", f"explode(sequence(0, length({column}))) AS _at")
        .selectExpr(*df.columns, f"explode(array({', '.join(key_exprs)})) AS _key")
    )


def _gap_keys(df: DataFrame, column: str, ref_length: str) -> DataFrame:
    """Generate one row per gap in each long string, keyed by the surrounding prefix and suffix.

    Gap positions are derived from ``ref_length``, a SQL expression for the reference string length.
    """
    prefix = f"left({column}, _start)"
    suffix = f"right({column}, _length - _start - _width - 1)"
    return (
        df.filter(f"length({column}) >= {_LONG}")
        .selectExpr("*", f"{ref_length} AS _length")
        .filter(f"_length > {_LONG}")
        .selectExpr("*", f"int(ceil(_length / {_SEGMENTS})) AS _width")
        .selectExpr("*", "explode(sequence(0, _length - 1, _width)) AS _start")
        .selectExpr(
            *df.columns, f"xxhash64(_length, _start, {prefix}, {suffix}) AS _key"
        )
    )
