"""Point-in-time attribution of tickets against the requester directory.

The change feeds define validity periods for every record. These determine who held each email
address and name at any time, and tickets are joined to that history as of their creation time.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from ticketloom.functions.text import in_domains, normalised
from ticketloom.model.labels import PartnerLabelResolver
from ticketloom.model.terms import INVESTOR, MANAGER, NAME_MATCH, STAFF, UNRESOLVED
from ticketloom.operators.joins import LookupSkew, join_lookup
from ticketloom.operators.rows import union_by_name
from ticketloom.operators.sieves import frequent_key_predicate, prefilter_by_keys
from ticketloom.operators.spells import build_state_intervals
from ticketloom.operators.temporal import DAWN, DUSK, as_of_join, holders_over_time
from ticketloom.sources.schemas import CHANGE_FEEDS, SCHEMAS
from ticketloom.sources.scratch import written

# The fields needed for attribution. A version that changes none of them starts no new period.
_TRACKED_FIELDS_BY_KIND = {
    "investors": {
        "email": normalised("email"),
        "name": normalised("full_name"),
        "entity_id": "entity_id",
        "relationship_manager_id": "relationship_manager_id",
    },
    "entities": {"partner_id": "partner_id", "kyc_status": "kyc_status"},
    "managers": {"email": normalised("email"), "partner_id": "partner_id"},
}
_FIELDS = list(
    dict.fromkeys(
        field for fields in _TRACKED_FIELDS_BY_KIND.values() for field in fields
    )
)

# Email match ranks, highest priority first. An investor without an entity does not resolve the
# requester, but still prevents a name match.
_PLACED_INVESTOR, _MANAGER, _UNPLACED_INVESTOR = range(3)

_HOLDER_IDS = (
    "if(kind = 'investors', id, NULL) AS investor_id",
    "if(kind = 'managers', id, NULL) AS rm_id",
    "entity_id",
    "partner_id",
    "relationship_manager_id",
)


def resolve_as_of_creation(
    tickets: DataFrame,
    read_raw: Callable[[str], DataFrame],
    label_resolver: PartnerLabelResolver,
    staff_domains: Sequence[str],
) -> DataFrame:
    """Return one row per staged ticket, with its best match and ``kyc_status`` as of creation.

    ``read_raw`` returns the investor, entity and manager snapshots and their change feeds. A
    snapshot row is valid until the record's first version in the feed. A ticket with a null
    ``created_at`` is treated as later than every version.
    """
    periods = _validity_periods(read_raw)
    email_history = written(holders_over_time(_email_holder_periods(periods)))
    entity_history = periods.filter("kind = 'entities'").selectExpr(
        "id AS key", "valid_from AS at", "struct(partner_id, kyc_status) AS state"
    )

    def join_as_of_creation(
        facts: DataFrame, changes: DataFrame, key: str, alias: str
    ) -> DataFrame:
        return as_of_join(
            facts, changes, key, f"coalesce(created_at, {DUSK})", alias, "ticket_id"
        )

    is_staff = in_domains("requester_email", staff_domains)
    needs_name_match = (
        f"by_email.lowest IS NULL AND requester_email IS NOT NULL AND NOT {is_staff}"
    )
    columns = [
        "ticket_id",
        "created_at",
        "requester_email",
        "requester_name_norm",
        "partner_label",
    ]
    by_email = join_as_of_creation(
        written(tickets[columns]), email_history, "requester_email", "by_email"
    )
    # Sort so that the repeated ids of each sender's tickets compress well.
    email_results = written(
        by_email.selectExpr(
            "ticket_id",
            "created_at",
            "partner_label",
            "by_email.lowest AS sender",
            f"{is_staff} AS is_staff",
            f"if({needs_name_match}, requester_name_norm, NULL) AS name",
        ).sortWithinPartitions("sender.entity_id")
    )
    unmatched = email_results.filter("name IS NOT NULL")
    candidates = prefilter_by_keys(
        _active_periods(periods, "investors"), unmatched.select("name")
    )
    name_history = written(
        holders_over_time(_holder_periods(candidates, "name", _UNPLACED_INVESTOR))
    )
    by_name = written(join_as_of_creation(unmatched, name_history, "name", "by_name"))
    classified = union_by_name(
        [by_name, email_results.filter("name IS NULL")]
    ).selectExpr(
        "ticket_id",
        "created_at",
        "partner_label",
        f"""CASE WHEN sender.rank = {_PLACED_INVESTOR} THEN '{INVESTOR}'
                 WHEN sender.rank = {_MANAGER} THEN '{MANAGER}'
                 WHEN is_staff THEN '{STAFF}'
                 WHEN by_name.holders > 0 THEN '{NAME_MATCH}'
                 ELSE '{UNRESOLVED}' END AS requester_type""",
        f"""CASE WHEN sender.rank <= {_MANAGER} THEN sender
                 WHEN by_name.holders = 1 THEN by_name.lowest END AS person""",
        "coalesce(by_name.holders > 1, false) AS is_ambiguous_match",
    )
    needs_label = f"requester_type = '{STAFF}' OR is_ambiguous_match"
    enriched = join_as_of_creation(
        classified, entity_history, "person.entity_id", "entity"
    )
    return (
        label_resolver.lowest()
        .read(enriched, needs_label, spread_by="ticket_id")
        .selectExpr(
            "ticket_id",
            "created_at",
            "requester_type",
            "person.investor_id",
            "person.rm_id",
            "person.entity_id",
            "coalesce(entity.partner_id, person.partner_id, label_partner_id) AS partner_id",
            "person.relationship_manager_id",
            "person.investor_id IS NOT NULL AS investor_resolved",
            "is_ambiguous_match",
            "entity.kyc_status",
        )
    )


def _validity_periods(read_raw: Callable[[str], DataFrame]) -> DataFrame:
    """Return each record's ``kind``, ``id``, tracked fields and ``exists`` per validity period.

    The extra kind ``presence`` tracks only whether each entity exists, ignoring field changes.
    """

    def read_versions(kind: str, table: str) -> DataFrame:
        exprs = _TRACKED_FIELDS_BY_KIND.get(kind, {})
        fields = ", ".join(
            f"{exprs.get(field, 'string(NULL)')} AS {field}" for field in _FIELDS
        )
        return union_by_name(
            [read_raw(table), read_raw(CHANGE_FEEDS[table])]
        ).selectExpr(
            f"struct('{kind}' AS kind, {SCHEMAS[table].names[0]} AS id) AS key",
            f"coalesce(updated_at, {DAWN}) AS at",
            "update_id AS sequence",
            f"if(is_deleted, NULL, struct({fields})) AS state",
        )

    tables_by_kind = {
        **{table: table for table in _TRACKED_FIELDS_BY_KIND},
        "presence": "entities",
    }
    versions = union_by_name(read_versions(*item) for item in tables_by_kind.items())
    columns = [
        "key.*",
        "state.*",
        "state IS NOT NULL AS exists",
        "valid_from",
        "valid_to",
    ]

    # A record with a single version is valid indefinitely, so it needs no sort or materialisation.
    open_ended = versions.selectExpr(
        "*", "at AS valid_from", "NULL::TIMESTAMP_NTZ AS valid_to"
    )
    has_changed = frequent_key_predicate(versions, "key", 1)
    if has_changed is None:
        return open_ended.selectExpr(*columns)
    intervals = build_state_intervals(versions.filter(has_changed)).filter(
        "valid_from IS DISTINCT FROM valid_to"
    )
    unchanged = open_ended.filter(~has_changed).selectExpr(*columns)
    return written(intervals.selectExpr(*columns)).union(unchanged)


def _email_holder_periods(periods: DataFrame) -> DataFrame:
    """Return the ranked holders of each email address with their validity periods."""
    investors = _active_periods(periods, "investors")
    entity_periods = _active_periods(periods, "presence").selectExpr(
        "id AS entity_id", "valid_from AS present_from", "valid_to AS present_to"
    )
    skew = LookupSkew(entity_periods, spread_by="present_from")
    investors_with_entity = (
        join_lookup(
            investors,
            entity_periods,
            ["entity_id"],
            spread_by="id, valid_from",
            how="inner",
            profile=investors,
            repeats=skew,
        )
        .selectExpr(
            "* EXCEPT (valid_from, valid_to)",
            "greatest(valid_from, present_from) AS valid_from",
            "least(valid_to, present_to) AS valid_to",
        )
        .filter("valid_to IS NULL OR valid_from < valid_to")
    )
    return union_by_name(
        [
            _holder_periods(investors_with_entity, "email", _PLACED_INVESTOR),
            _holder_periods(_active_periods(periods, "managers"), "email", _MANAGER),
            _holder_periods(investors, "email", _UNPLACED_INVESTOR, ids=()),
        ]
    )


def _active_periods(periods: DataFrame, kind: str) -> DataFrame:
    return periods.filter(f"exists AND kind = '{kind}'")


def _holder_periods(
    periods: DataFrame, key: str, rank: int, ids: Sequence[str] = _HOLDER_IDS
) -> DataFrame:
    """Project ``periods`` to the input schema of ``holders_over_time``, dropping null keys."""
    holder_expr = f"struct({', '.join([f'{rank} AS rank', *ids])}) AS holder"
    holders = periods.selectExpr(f"{key} AS key", holder_expr, "valid_from", "valid_to")
    return holders.filter("key IS NOT NULL")
