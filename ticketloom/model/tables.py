"""The eleven stored tables of the support model, by layer."""

from dataclasses import dataclass


@dataclass(frozen=True)
class ModelTable:
    """Maps the table ``name`` to the ``Snapshot`` attribute ``part`` that it materialises.

    Each file is sorted by the ``clustered_by`` columns. This co-locates repeated emails, names and
    IDs, which improves compression on disk and in downstream shuffles.
    """

    name: str
    part: str
    clustered_by: tuple[str, ...] = ()


TICKETS = ModelTable("stg_tickets", "tickets", clustered_by=("requester_email",))
INVESTORS = ModelTable("stg_investors", "investors")
ENTITIES = ModelTable("stg_entities", "entities")
MANAGERS = ModelTable("stg_managers", "managers")
PARTNERS = ModelTable("stg_partners", "partners")
CLOSES = ModelTable("stg_closes", "closes")
PARTNER_LABELS = ModelTable("int_partner_label_normalised", "partner_labels")
RESOLVED = ModelTable(
    "int_ticket_requester_resolved", "resolved", clustered_by=("requester_email",)
)
INVESTOR_MART = ModelTable("mart_investor_support_summary", "investor_summary")
MONTHLY_MART = ModelTable("mart_ticket_volume_vs_closes", "monthly_mart")
TAG_MART = ModelTable("mart_ticket_tags_exploded", "tag_mart")

# Each table depends only on upstream layers.
LAYERS = {
    "staging": (TICKETS, INVESTORS, ENTITIES, MANAGERS, PARTNERS, CLOSES),
    "intermediate": (PARTNER_LABELS, RESOLVED),
    "mart": (INVESTOR_MART, MONTHLY_MART, TAG_MART),
}
ALL_TABLES = tuple(table for layer in LAYERS.values() for table in layer)
