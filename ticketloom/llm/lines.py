"""Line-level deduplication with an exact set-similarity join, using only DataFrame functions.

A line's tokens are its distinct lowercase words. A line is removed if its Jaccard similarity to any
earlier line in the corpus, ordered by ``doc_id`` and then line number, is at least ``percent``.

1. Count token frequencies across the corpus and sort each line's tokens, rarest first.
2. Collapse lines with identical token sets into one node. Only its earliest line can be kept.
3. Mark a node as ``settled`` (a confirmed duplicate) once it matches any earlier line. In a large
   group of near-duplicates, each node is compared with only a few earlier ones: the closest among
   its neighbours under the same blocking key (``kind``) and the group's representatives (leaders).
4. Join every unsettled node to all nodes of similar size that share a prefix token, as similar sets
   must. The length, positional and bitmap filters run inside that join and prune only pairs that
   cannot be similar. The remaining candidates are verified by comparing their words.

See Xiao et al., "Efficient similarity joins for near duplicate detection" (2008), and Sandes et
al., "Bitmap filter: speeding up exact set similarity joins with bitwise operations" (2020).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketloom.functions.expressions import aliased_columns
from ticketloom.llm.cells import join_with_bitmap_filter
from ticketloom.llm.rows import document_key, pack_rows, unpack_rows, replace_text
from ticketloom.llm.similarity import confirmed_pairs
from ticketloom.llm.steps import stored
from ticketloom.operators.joins import find_hot_values, join_candidates, join_lookup
from ticketloom.operators.rows import first_per_key, union_by_name
from ticketloom.operators.sieves import (
    aggregate_cells_to_array,
    bloom_filter_predicate,
    prefilter_by_keys,
)
from ticketloom.operators.sizes import broadcast_limit, input_bytes, shuffle_partitions

# Word sets ignore word order, so they need a higher threshold than shingle sets.
SIMILARITY_THRESHOLD_PERCENT = 80

# Number of one-byte hash buckets for token frequencies, regardless of corpus size. Collisions
# overestimate a token's frequency, which costs time but never causes a missed match.
_HASH_BUCKETS = 2**20

# Buckets aggregated per row, so that a task's counts fit in Spark's fastest hash table.
_BUCKETS_PER_ROW = 16

# Spark interprets lambdas, so the bitmap expression is unrolled for this many tokens to use codegen.
_MAX_CODEGEN_TOKENS = 96

# Near-duplicate groups smaller than this are left to the prefix join.
_LARGE_GROUP_THRESHOLD = 8

# Groups are sorted in blocks of about this many nodes, so that no task gets an entire large group.
_BLOCK_SIZE = 4096

# A token's leader is sampled from this many of the earliest variants with it in their prefix.
_EARLY = 16

# The join processes tokens in this many sequential batches to limit local disk usage.
_TOKEN_SHARES = 2

# Hashes rarely repeat, so dictionary encoding is wasted work.
_NO_DICTIONARY_ENCODING = {"parquet.enable.dictionary": "false"}

# Avoid reshuffling rows that are already partitioned by a subset of the join keys.
_COPARTITIONED_JOIN_CONF = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}

# Target number of postings per join task, since the task's hash table cannot spill.
_POSTINGS_PER_TASK = 2**18

# A node ID is derived from ``place``, and its upper 32 bits from the document alone, so a pair's
# words can be fetched without reading the nodes. Lines are settled and removed by the full ``place``.
_NODE_ID_EXPR = "xxhash64(place.key) ^ place.number"

# Node columns required by the candidate filters.
_SIGNATURE_COLUMNS = ("node", "size", "low_bits", "high_bits")

_HAMMING_DISTANCE_EXPR = (
    "(bit_count(low_bits ^ other_low_bits) + bit_count(high_bits ^ other_high_bits))"
)


def remove_repeated_lines(
    docs: DataFrame, percent: int = SIMILARITY_THRESHOLD_PERCENT
) -> DataFrame:
    """Remove lines from ``docs`` that are near-duplicates of earlier lines.

    Adds or overwrites ``n_lines`` and ``removed_lines`` (zero-based line numbers). Text is split on
    line feeds, and blank lines are always kept. Null text stays null and has no lines. A document
    that loses all its lines is kept with empty text. Documents with a null ID are ordered last.
    Rows with the same ID and text are treated as one document and get the same result.
    """
    if not 0 < percent <= 100:
        raise ValueError("percent must be from 1 to 100")
    texts = docs.select(document_key().alias("key"), "text")
    nodes = _materialise_nodes(_explode_lines(texts), percent)
    variant_matches = _later_matches(
        _find_variant_pairs(nodes, percent), texts, percent
    )
    prefix_matches = _later_matches(
        _find_prefix_pairs(nodes, variant_matches, percent), texts, percent
    )
    return _rebuild_documents(
        docs,
        stored(_unmatched_line_numbers(nodes, variant_matches.union(prefix_matches))),
    )


def _explode_lines(texts: DataFrame) -> DataFrame:
    """Return one row per ``line``, with its document key and line number in a ``place`` struct."""
    numbered_lines = texts.select(
        "key", F.posexplode(F.split("text", "\n")).alias("number", "line")
    )
    return numbered_lines.select(F.struct("key", "number").alias("place"), "line")


def _words() -> Column:
    """Lowercase ``line`` and split on whitespace. A single-character split avoids a regex."""
    has_other_whitespace = " OR ".join(
        f"contains(line, char({ord(char)}))" for char in "\t\v\f\r"
    )
    normalised = (
        rf"if({has_other_whitespace}, regexp_replace(line, r'[\x09-\x0D]', ' '), line)"
    )
    return F.split(F.lower(F.expr(normalised)), " ")


def _hash_words(lines: DataFrame) -> DataFrame:
    """Return each line's ``place`` and word ``hashes``, or the input if it is already hashed."""
    hashes = F.transform(_words(), lambda word: F.xxhash64(word))
    return (
        lines
        if "hashes" in lines.columns
        else lines.select("place", hashes.alias("hashes"))
    )


def _materialise_nodes(lines: DataFrame, percent: int) -> DataFrame:
    """Build and materialise the nodes, tokenising the corpus once for both counting and sorting."""
    hashed_lines = _hash_words(lines).persist()
    try:
        nodes = _build_nodes(
            hashed_lines, _build_frequency_table(hashed_lines), percent
        )
        return stored(
            nodes.selectExpr("*", f"{_NODE_ID_EXPR} AS node"), _NO_DICTIONARY_ENCODING
        )
    finally:
        hashed_lines.unpersist(blocking=True)


def _build_frequency_table(lines: DataFrame) -> Column:
    """Build an array of log-scaled token counts, indexed by hash bucket."""
    num_rows = _HASH_BUCKETS // _BUCKETS_PER_ROW
    log_counts = (
        f"tinyint(least(3 * log2(count(*) FILTER (WHERE slot = {slot}) + 1), 127))"
        for slot in range(_BUCKETS_PER_ROW)
    )
    bucket_counts = (
        _hash_words(lines)
        .selectExpr("explode(hashes) AS hashed")
        .selectExpr(f"hashed & {_HASH_BUCKETS - 1} AS cell")
        .select(
            *aliased_columns(
                cell=f"cell DIV {_BUCKETS_PER_ROW}",
                slot=f"cell & {_BUCKETS_PER_ROW - 1}",
            )
        )
        .groupBy("cell")
        .agg(*aliased_columns(levels=f"array({', '.join(log_counts)})"))
    )
    table = aggregate_cells_to_array(
        bucket_counts,
        num_rows,
        f"coalesce(max(levels), array_repeat(0Y, {_BUCKETS_PER_ROW}))",
    )
    return stored(table.select(F.flatten("cells").alias("cells"))).scalar()


def _bitmap(bit: str) -> str:
    """Build the SQL for a 64-bit XOR bitmap of ``tokens``.

    ``bit`` is a SQL template with ``{}`` for the token. A token flips one bit if it evaluates to 1.
    """

    def token_mask(token: str) -> str:
        return f"shiftleft({bit.format(token)}, int({token} & 63))"

    def xor_masks(start: int, end: int) -> str:
        if end - start == 1:
            return f"if(size(tokens) > {start}, {token_mask(f'tokens[{start}]')}, 0L)"
        middle = (start + end) // 2
        return f"({xor_masks(start, middle)} ^ {xor_masks(middle, end)})"

    tail_tokens = f"slice(tokens, {_MAX_CODEGEN_TOKENS + 1}, size(tokens))"
    tail_bitmap = (
        f"aggregate({tail_tokens}, 0L, (bits, token) -> bits ^ {token_mask('token')})"
    )
    return f"{xor_masks(0, _MAX_CODEGEN_TOKENS)} ^ if(size(tokens) > {_MAX_CODEGEN_TOKENS}, {tail_bitmap}, 0L)"


def _prefix_size(size: str, percent: int) -> str:
    """Build the SQL for the prefix length: the most tokens a similar set can lack, plus one."""
    return f"int({size} * {100 - percent}L DIV 100) + 1"


def _build_nodes(lines: DataFrame, frequency_table: Column, percent: int) -> DataFrame:
    """Return one row per distinct token set, with the ``place`` of its earliest line.

    Each token is packed into one integer, with its frequency in the high bits and its hash in the
    low bits, so that the rarest tokens sort first.
    """
    # The generator stops Spark from merging this step into the interpreted lambda below.
    distinct_hashes = "explode(array(array_except(hashes, array(xxhash64('')))))"
    # Frequencies are never null, but Spark sorts without boxing only if elements are non-nullable.
    frequency = f"coalesce(bigint(rarity[hashed & {_HASH_BUCKETS - 1}]), 0L)"
    sort_key = f"shiftleft({frequency}, 56) | shiftrightunsigned(hashed, 8)"
    signatures = (
        _hash_words(lines)
        .selectExpr("place", f"{distinct_hashes} AS hashes")
        .withColumn("rarity", frequency_table)
        .selectExpr(
            "place", f"sort_array(transform(hashes, hashed -> {sort_key})) AS tokens"
        )
        .selectExpr("*", f"{_prefix_size('size(tokens)', percent)} AS prefix_size")
        .selectExpr(
            "place",
            "xxhash64(tokens) AS long_hash",
            "hash(tokens) AS short_hash",
            "size(tokens) AS size",
            "slice(tokens, 1, prefix_size) AS prefix",
            "xxhash64(slice(tokens, prefix_size, 3)) AS first_kind",
            "xxhash64(slice(tokens, prefix_size + 3, 4)) AS second_kind",
            f"{_bitmap('1L')} AS all_bits",
            f"{_bitmap('shiftright({}, 6) & 1L')} AS high_bits",
        )
    )
    return (
        first_per_key(signatures, ["long_hash", "short_hash"], "place")
        .withColumn("low_bits", F.expr("all_bits ^ high_bits"))
        .drop("long_hash", "short_hash", "all_bits")
        .filter("size > 0")
    )


def _find_variant_pairs(nodes: DataFrame, percent: int) -> DataFrame:
    """Pair each variant of a frequent line with its closest few earlier candidates.

    This is only an optimisation, since the prefix join finds any remaining duplicates. However,
    that join pairs a variant with all earlier ones, so this pass needs very high recall.
    """
    group_candidates = stored(_filter_candidates(_pair_within_groups(nodes), percent))
    variants = first_per_key(group_candidates, ["node"], "other_node")
    leader_candidates = _filter_candidates(
        _pair_with_token_leaders(nodes, variants), percent
    )
    # At larger Hamming distances more bit flips may have cancelled out, so try more candidates.
    nearest_candidates = "slice(offers.other_node, 1, 2 + int(offers[0].flipped DIV 4))"
    return _deduplicate_pairs(
        union_by_name(
            df.select("node", "other_node", "flipped")
            for df in (group_candidates, leader_candidates)
        )
        .groupBy("node")
        .agg(
            *aliased_columns(
                offers="sort_array(collect_set(struct(flipped, other_node)))"
            )
        )
        .selectExpr("node", f"explode({nearest_candidates}) AS other_node")
    )


def _filter_candidates(candidates: DataFrame, percent: int) -> DataFrame:
    """Keep pairs that may be similar and add their bitmap Hamming distance as ``flipped``."""
    other_fields = (f"other.{name} AS other_{name}" for name in _SIGNATURE_COLUMNS)
    filtered = candidates.selectExpr("* EXCEPT (other)", *other_fields).filter(
        _may_be_similar(percent)
    )
    return filtered.selectExpr("*", f"{_HAMMING_DISTANCE_EXPR} AS flipped")


def _pair_within_groups(nodes: DataFrame) -> DataFrame:
    """Pair each node in a large group with the group's earliest node and two preceding nodes.

    The paired node is returned as ``other``. Variants of a line differ mostly in their rarest
    tokens, so the blocking key (``kind``) hashes the next few tokens. An unrelated line can share
    that key, and may even be the earliest in the group.
    """
    blocking_keys = "explode(array(first_kind, second_kind)) AS kind"
    keyed_nodes = nodes.selectExpr(
        "place", "prefix", *_SIGNATURE_COLUMNS, blocking_keys
    )
    large_groups = stored(
        keyed_nodes.groupBy("kind").count().filter(f"count >= {_LARGE_GROUP_THRESHOLD}")
    )
    members = stored(
        join_lookup(keyed_nodes, large_groups, ["kind"], spread_by="node", how="inner")
    )
    signature = f"struct({', '.join(_SIGNATURE_COLUMNS)})"
    earliest_nodes = stored(
        members.groupBy("kind").agg(
            *aliased_columns(first=f"min_by({signature}, place)")
        )
    )
    block_window = f"PARTITION BY kind, pmod(xxhash64(node, kind), count DIV {_BLOCK_SIZE} + 1) ORDER BY place"
    predecessors = (
        f"lag({signature}, {offset}) OVER ({block_window})" for offset in (1, 2)
    )
    return (
        join_lookup(members, earliest_nodes, ["kind"], spread_by="node", how="inner")
        .selectExpr(
            "place",
            "prefix",
            *_SIGNATURE_COLUMNS,
            f"array(first, {', '.join(predecessors)}) AS others",
        )
        .selectExpr("* EXCEPT (others)", "explode(others) AS other")
        .filter("other.node != node")
    )


def _pair_with_token_leaders(nodes: DataFrame, variants: DataFrame) -> DataFrame:
    """Pair each node with the earlier leaders (``other``) of its frequently shared prefix tokens.

    This finds variants whose edits changed their blocking keys. Each token has one leader, sampled
    per token so that a single outlier cannot represent an entire group.
    """
    earliest_variants = (
        variants.selectExpr("place", *_SIGNATURE_COLUMNS, "explode(prefix) AS token")
        .selectExpr(
            "*", "row_number() OVER (PARTITION BY token ORDER BY place) AS rank"
        )
        .filter(f"rank <= {_EARLY}")
        .selectExpr("*", "count(*) OVER (PARTITION BY token) AS holders")
        .filter(f"holders >= {_LARGE_GROUP_THRESHOLD}")
    )
    leaders = stored(
        first_per_key(earliest_variants, ["token"], "xxhash64(token, rank)").select(
            "token",
            F.col("place").alias("other_place"),
            F.struct(*_SIGNATURE_COLUMNS).alias("other"),
        )
    )
    tokens = nodes.selectExpr("place", *_SIGNATURE_COLUMNS, "explode(prefix) AS token")
    filtered_tokens = prefilter_by_keys(tokens, leaders.select("token"))
    candidates = join_lookup(
        filtered_tokens, leaders, ["token"], spread_by="node", how="inner"
    )
    return candidates.filter("other_place < place")


def _find_prefix_pairs(
    nodes: DataFrame, known_duplicates: DataFrame, percent: int
) -> DataFrame:
    """Find all candidate pairs whose later node is not in ``known_duplicates``.

    Both sides of the join reuse a single shuffle of the postings. Only hot tokens that would
    overload a task use a salted join instead.
    """
    postings = _build_postings(nodes, known_duplicates)
    (num_postings,) = nodes.selectExpr(
        f"coalesce(sum({_prefix_size('size', percent)}), 0)"
    ).first()
    min_partitions = num_postings // (_TOKEN_SHARES * _POSTINGS_PER_TASK) + 1
    num_partitions = max(
        min_partitions, nodes.sparkSession.sparkContext.defaultParallelism
    )
    hot_tokens = find_hot_values(
        postings,
        "token",
        max(_TOKEN_SHARES * num_partitions, shuffle_partitions(nodes)),
    )
    is_hot = F.col("token").isin(hot_tokens)

    # From their first shared token on, both sets need enough tokens to reach the required overlap.
    positional_filter = (
        "other_size <= largest_partner AND size <= other_largest_partner"
    )
    is_other_smaller = "other_size < size OR other_size = size AND other_node < node"
    # A settled node is indexed under several size classes, so match only on the smaller node's.
    matches_size_class = f"size_class = {_size_class('least(size, other_size)')}"
    dedup_filter = f"if(other_settled, other_doc_order <= doc_order AND {matches_size_class}, {is_other_smaller})"
    is_candidate = (
        f"{_may_be_similar(percent)} AND {positional_filter} AND {dedup_filter}"
    )

    def find_batch_pairs(batch: int) -> DataFrame:
        batch_postings = postings.filter(~is_hot).filter(
            f"pmod(token, {_TOKEN_SHARES}) = {batch}"
        )
        probes, index = _build_join_sides(
            batch_postings.repartition(num_partitions, F.hash("token")), percent
        )
        # Spark packs two 32-bit join keys into one long, for which it has a faster hash table.
        join_condition = """hash(token) = hash(other_token)
            AND hash(size_class, token) = hash(other_size_class, other_token)"""
        joined = probes.join(index.hint("shuffle_hash"), F.expr(join_condition))
        return _deduplicate_pairs(joined.filter(is_candidate))

    pair_batches = [find_batch_pairs(batch) for batch in range(_TOKEN_SHARES)]
    if hot_tokens:
        probes, index = _build_join_sides(postings.filter(is_hot), percent)
        joined = join_candidates(
            probes.selectExpr("*", "token ^ size_class AS meeting"),
            index.selectExpr("*", "other_token ^ other_size_class AS meeting"),
            key="meeting",
            left_spread_by="node",
            right_spread_by="other_node",
        )
        pair_batches.append(_deduplicate_pairs(joined.filter(is_candidate)))
    return stored(union_by_name(pair_batches).distinct())


def _build_postings(nodes: DataFrame, known_duplicates: DataFrame) -> DataFrame:
    """Return one row per prefix ``token``, packing size, position and settled flag into ``state``."""
    # A join adds null checks to each side's nullable columns, which would prevent shuffle reuse.
    non_null_columns = [f"coalesce({name}, 0) AS {name}" for name in _SIGNATURE_COLUMNS]
    doc_order = f"coalesce(bigint(place.key.doc_id), {2**63 - 1}L) AS doc_order"
    state = "shiftleft(bigint(size), 32) | shiftleft(bigint(position), 1) | if(settled, 1L, 0L)"
    return union_by_name(
        df.selectExpr(*non_null_columns, doc_order, "settled", "prefix")
        .selectExpr("* EXCEPT (prefix)", "posexplode(prefix) AS (position, token)")
        .selectExpr("* EXCEPT (size, position, settled)", f"{state} AS state")
        .fillna(0, ["token"])
        for df in _flag_settled_nodes(nodes, known_duplicates)
    )


def _build_join_sides(postings: DataFrame, percent: int) -> tuple[DataFrame, DataFrame]:
    """Build the probe and index sides by ``size_class``, prefixing index columns with ``other_``.

    Nodes are joined on a token and the smaller node's size class, so most pairs that the length
    and positional filters would drop are never generated.
    """
    remaining_tokens = f"size - (shiftright(state, 1) & {2**31 - 1})"

    # Drop rows in the generator, since a filter would be pushed down below the shuffle.
    def explode_size_classes(
        df: DataFrame, min_size: str, condition: str = "true"
    ) -> DataFrame:
        unpacked = df.selectExpr("*", "shiftright(state, 32) AS size").selectExpr(
            "* EXCEPT (state)",
            "(state & 1) = 1 AS settled",
            f"{100 + percent} * ({remaining_tokens}) DIV {percent} - size AS largest_partner",
        )
        max_size = "least(size, largest_partner)"
        size_classes = f"sequence({_size_class(min_size)}, {_size_class(max_size)}, 1)"
        eligible_classes = (
            f"if({condition} AND {min_size} <= {max_size}, {size_classes}, NULL)"
        )
        return unpacked.selectExpr("*", f"explode({eligible_classes}) AS size_class")

    min_match_size = f"(size * {percent} + 99) DIV 100"
    # Sort probes by token so that consecutive lookups find its index rows in the CPU cache.
    sorted_postings = postings.sortWithinPartitions(F.expr(f"token & {2**16 - 1}"))
    probes = explode_size_classes(sorted_postings, min_match_size, "NOT settled")
    # An unsettled node is looked up only as the smaller of a pair.
    index = explode_size_classes(postings, f"if(settled, {min_match_size}, size)")
    return probes, index.toDF(*(f"other_{name}" for name in index.columns))


def _size_class(size: str) -> str:
    """Build the SQL for a monotonic ``size`` bucket, about a sixth of a typical line's size wide."""
    return f"int(10 * sqrt(sqrt({size})))"


def _flag_settled_nodes(
    nodes: DataFrame, known_duplicates: DataFrame
) -> list[DataFrame]:
    """Split the nodes into two DataFrames, each with a ``settled`` flag.

    Only Bloom filter hits are joined, so most nodes are neither shuffled nor materialised.
    """
    may_be_settled = bloom_filter_predicate(nodes, known_duplicates.select("node"))
    flags = known_duplicates.selectExpr("*", "true AS settled")
    bloom_hits = stored(
        nodes.filter(may_be_settled).join(flags, known_duplicates.columns, "left")
    )
    bloom_misses = nodes.filter(~may_be_settled).selectExpr("*", "false AS settled")
    return [bloom_hits.fillna(False, ["settled"]), bloom_misses]


def _may_be_similar(percent: int) -> str:
    """Build the SQL for the bitmap and length filters. Each unshared token flips at most one bit."""
    length_filter = (
        f"100L * least(size, other_size) >= {percent}L * greatest(size, other_size)"
    )
    return f"{100 + percent}L * {_HAMMING_DISTANCE_EXPR} <= {100 - percent}L * (size + other_size) AND {length_filter}"


def _deduplicate_pairs(candidates: DataFrame) -> DataFrame:
    return stored(
        candidates.selectExpr("node AS a", "other_node AS b").distinct(),
        _COPARTITIONED_JOIN_CONF,
    )


def _later_matches(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Verify pairs on their words and return the later ``node`` and ``place`` of each match."""
    candidate_nodes = stored(
        pairs.selectExpr("explode(array(a, b)) AS node").distinct()
    )
    texts = texts.selectExpr("*", "shiftright(xxhash64(key), 32) AS document")
    may_have_candidate = bloom_filter_predicate(
        texts, candidate_nodes.selectExpr("shiftright(node, 32) AS document")
    )
    lines = _explode_lines(texts.filter(may_have_candidate)).selectExpr(
        "*", f"{_NODE_ID_EXPR} AS node"
    )
    # Keep the words in one string until they are compared, as it is much smaller than an array.
    elements = F.concat_ws(" ", F.array_except(_words(), F.array(F.lit("")))).alias(
        "elements"
    )
    candidate_words = join_with_bitmap_filter(lines, candidate_nodes, "node").select(
        "node", "place", elements
    )
    word_sets = stored(candidate_words, _NO_DICTIONARY_ENCODING)
    verified_pairs = confirmed_pairs(
        pairs, word_sets, percent, as_array="split({}, ' ')"
    )
    later_node_columns = aliased_columns(
        node="if(place_a > place_b, a, b)", place="greatest(place_a, place_b)"
    )
    return stored(verified_pairs.select(*later_node_columns).distinct())


def _unmatched_line_numbers(nodes: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Collect the line numbers of non-duplicate nodes per document ``key``, using 64-line bitmaps."""
    key_columns = ("unnamed", "doc_id", "text_hash")
    line_mask = "shiftleft(1L, place.number % 64)"
    line_flags = (
        df.selectExpr("place.key.*", "place.number", f"{line_mask} AS {name}")
        for name, df in (("present", nodes), ("gone", duplicates))
    )
    is_bit_set = "number -> getbit(bits, number % 64) = 1"
    line_numbers = (
        f"filter(sequence(start, start + length(bin(bits)) - 1), {is_bit_set})"
    )
    return (
        union_by_name(line_flags)
        .repartition(*key_columns)
        .groupBy(*key_columns, *aliased_columns(start="number - number % 64"))
        .agg(*aliased_columns(bits="bit_or(present) & ~coalesce(bit_or(gone), 0L)"))
        .groupBy(*key_columns)
        .agg(*aliased_columns(staying=f"flatten(collect_list({line_numbers}))"))
        .select(F.struct(*key_columns).alias("key"), "staying")
    )


def _rebuild_documents(docs: DataFrame, staying: DataFrame) -> DataFrame:
    lines = F.coalesce(F.split("row.text", "\n"), F.array())
    removal_candidates = "array_except(numbers, coalesce(staying, array()))"
    removed_lines = rf"filter({removal_candidates}, number -> lines[number] RLIKE r'[^\x20\x09-\x0D]')"
    # A hash join avoids sorting the texts but cannot spill, so each partition must be small.
    if input_bytes(staying) <= broadcast_limit(staying) * shuffle_partitions(staying):
        staying = staying.hint("shuffle_hash")
    annotated_docs = (
        pack_rows(docs, key=document_key())
        .join(staying, "key", "left")
        .select("row", "staying", F.explode(F.array(lines)).alias("lines"))
        .selectExpr("*", "transform(lines, (line, number) -> number) AS numbers")
        .selectExpr("*", "size(lines) AS n_lines", f"{removed_lines} AS removed_lines")
    )
    retained_lines = F.expr(
        "transform(array_except(numbers, removed_lines), number -> lines[number])"
    )
    updated_docs = replace_text(
        annotated_docs, F.size("removed_lines") > 0, F.array_join(retained_lines, "\n")
    )
    return unpack_rows(updated_docs, "n_lines", "removed_lines")
