"""Exact Jaccard verification, the final step of the similarity joins."""

from pyspark.sql import DataFrame

from ticketloom.operators.joins import join_lookup


def confirmed_pairs(
    pairs: DataFrame, sets: DataFrame, percent: int, as_array: str | None = None
) -> DataFrame:
    """Return the ``pairs`` whose sets have a Jaccard similarity of at least ``percent``.

    Args:
        pairs: materialized candidate pairs of nodes ``a`` and ``b``. Either may be heavily skewed.
        sets: each ``node`` with its distinct ``elements``. Extra columns are passed through for
            both nodes, suffixed with ``_a`` or ``_b``.
        as_array: SQL template that converts packed elements to an array, with ``{}`` as the
            column placeholder.
    """
    joined = pairs
    for side in ("a", "b"):
        lookup = sets.toDF(
            *(side if name == "node" else f"{name}_{side}" for name in sets.columns)
        )
        joined = join_lookup(
            joined, lookup, [side], spread_by="a, b", how="inner", profile=pairs
        )
    if as_array:
        # The generator blocks predicate pushdown, so each set is unpacked only once.
        array_exprs = (
            f"{as_array.format(name)} AS {name}"
            for name in ("elements_a", "elements_b")
        )
        unpack_expr = f"inline(array(struct({', '.join(array_exprs)})))"
        joined = joined.selectExpr("* EXCEPT (elements_a, elements_b)", unpack_expr)
    # Rearranged using union = size_a + size_b - intersection, to compute the intersection once.
    intersection_size = "size(array_intersect(elements_a, elements_b))"
    total_size = "size(elements_a) + size(elements_b)"
    matches = joined.filter(
        f"{100 + percent}L * {intersection_size} >= {percent}L * ({total_size})"
    )
    return matches.drop("elements_a", "elements_b")
