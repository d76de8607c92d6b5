"""Licence detection by hashing normalised text, using only DataFrame functions.

Normalisation lowercases the text, standardises variant spellings and strips punctuation,
whitespace, list markers and copyright lines. The SHA-256 digest of the full text is joined to the
digests of known licences, which are normalised in the same way. Each paragraph and line is also
hashed and looked up, to detect notices embedded in longer documents.

Matching is exact: a licence with one word changed, or only mentioned by name, is not reported.
"""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketloom.functions.expressions import aliased_columns
from ticketloom.llm.licence_texts import (
    NOTICE_PARTS,
    get_licence_names,
    get_licence_texts,
)
from ticketloom.llm.rows import document_key
from ticketloom.llm.steps import stored
from ticketloom.operators.joins import join_lookup
from ticketloom.operators.rows import repeat_rows

# Equivalent spellings in licence texts, mapped to their canonical form.
EQUIVALENT_SPELLINGS = {
    "&": "and",
    "acknowledgement": "acknowledgment",
    "authoris": "authoriz",
    "centre": "center",
    "favour": "favor",
    "https:": "http:",
    "judgement": "judgment",
    "licenc": "licens",
    "organis": "organiz",
    "owner": "holder",
    "programme": "program",
    "utilis": "utiliz",
    "whilst": "while",
}

# Match a whole copyright line or a list marker at the start of a line, after any comment markers.
# A copyright line needs a symbol or a year, since wrapped text can also start with "copyright".
_COPYRIGHT = (
    r"(?:(?:copyright|copr\.)[ :]*+(?:©|\(c\)|\d{4}|[\[<{]y)|©|\(c\) *+\d{4})[^\n]*+"
)
_LIST_MARKER = r"(?:\d{1,2}[.)]|[a-z]\)|[ivx]{2,4}\))(?=[ \t]++\S)"
_IGNORED = rf"\n[^\p{{L}}\p{{N}}\n]{{0,40}}?(?:{_COPYRIGHT}|{_LIST_MARKER})"
_PUNCTUATION_AND_SPACES = r"[^\p{L}\p{N}\n]++"

_DIGEST = "unhex(sha2(unit, 256)) AS digest"


def build_builtin_catalogue(spark: SparkSession) -> DataFrame:
    """Build a (``licence``, ``text``) catalogue of common texts, tags and one-sentence notices."""

    def pairs_to_df(pairs: Sequence[tuple[str, str]]) -> DataFrame:
        pair = F.explode(F.from_json(F.lit(json.dumps(pairs)), "array<array<string>>"))
        exploded = spark.sql("SELECT 1").select(pair.alias("pair"))
        return exploded.selectExpr("pair[0] AS licence", "pair[1] AS text")

    notices = pairs_to_df(get_licence_names())
    part_columns = ["subject", "verb", "article", "ending"]
    for column, choices in zip(part_columns, NOTICE_PARTS):
        notices = notices.withColumn(column, F.explode(F.lit(list(choices))))
    sentence = F.concat_ws(" ", *part_columns[:-1], "text", part_columns[-1])
    return pairs_to_df(get_licence_texts()).union(notices.select("licence", sentence))


def read_catalogue(spark: SparkSession, directory: str) -> DataFrame:
    """Read a catalogue from a directory of text files, each named after its licence."""
    files = spark.read.text(directory, wholetext=True)
    licence = F.regexp_replace("_metadata.file_name", r"\.txt$", "")
    return files.select(licence.alias("licence"), F.col("value").alias("text"))


def scan_licences(docs: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Return one row per row of ``docs``, listing the ``catalogue`` licences found in it.

    The output columns are ``doc_id``; ``digest``, the hash of the full normalised text;
    ``is_licence_text``, true if the full text matches a catalogue entry; and ``licences``, the
    sorted matches for the text, its paragraphs and its lines. Null text is treated as empty and
    matches nothing. IDs may be null or duplicated. A text listed under several licences in the
    catalogue matches all of them.
    """
    known_digests = stored(
        catalogue.select(
            "licence", F.replace(_canonical_lines(), F.lit("\n")).alias("unit")
        )
        .filter("licence IS NOT NULL AND unit != ''")
        .groupBy(F.expr(_DIGEST))
        .agg(*aliased_columns(licences="collect_set(licence)"))
    )
    # The full text comes first, and any paragraph or line equal to it is deduplicated before lookup.
    paragraphs = r"split(replace(replace(lines, '\n\n', ' '), '\n'), ' ')"
    parts = rf"concat({paragraphs}, split(lines, '\n'))"
    unit_digests = (
        docs.select(document_key().alias("key"), _canonical_lines().alias("lines"))
        .selectExpr("key", r"replace(lines, '\n') AS entire", f"{parts} AS parts")
        .selectExpr(
            "key", "posexplode(array_union(array(entire), parts)) AS (place, unit)"
        )
        .selectExpr("key", "place = 0 AS is_entire", _DIGEST)
    )
    scan_results = (
        join_lookup(unit_digests, known_digests, ["digest"], spread_by="key")
        .groupBy("key")
        .agg(
            *aliased_columns(
                digest="lower(hex(max(digest) FILTER (WHERE is_entire)))",
                is_licence_text="any(is_entire AND licences IS NOT NULL)",
                licences="sort_array(array_distinct(flatten(collect_set(licences))))",
                copies="count_if(is_entire)",
            )
        )
    )
    return repeat_rows(
        scan_results.selectExpr("key.doc_id", "* EXCEPT (key)"), "copies"
    )


def _canonical_lines() -> Column:
    """Normalise ``text`` to the letters and digits used for matching, preserving line feeds."""
    text = F.regexp_replace(
        F.lower(F.concat_ws("", F.lit("\n"), "text")), _IGNORED, "\n"
    )
    for variant, canonical in EQUIVALENT_SPELLINGS.items():
        text = F.replace(text, F.lit(variant), F.lit(canonical))
    return F.regexp_replace(text, _PUNCTUATION_AND_SPACES, "")
