"""The declared schema of every input. Each table's key is its first column."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_TEXT = StringType()
_LONG = LongType()
_TIME = TimestampNTZType()

TIME_TYPES = (_TIME, DateType())


def _build_schema(**columns: DataType) -> StructType:
    return StructType([StructField(name, dtype) for name, dtype in columns.items()])


TICKETS = _build_schema(
    ticket_id=_LONG,
    requester_email=_TEXT,
    requester_name=_TEXT,
    subject=_TEXT,
    status=_TEXT,
    priority=_TEXT,
    created_at=_TIME,
    resolved_at=_TIME,
    tags=_TEXT,
    partner_label=_TEXT,
)

_CDC_METADATA = _build_schema(
    update_id=_LONG, updated_at=_TIME, exported_at=_TIME, is_deleted=BooleanType()
)

SCHEMAS = {
    "tickets": TICKETS,
    "investors": _build_schema(
        investor_id=_TEXT,
        user_id=_TEXT,
        email=_TEXT,
        full_name=_TEXT,
        entity_id=_TEXT,
        country=_TEXT,
        created_at=_TIME,
        relationship_manager_id=_TEXT,
    ),
    "entities": _build_schema(
        entity_id=_TEXT,
        entity_name=_TEXT,
        partner_id=_TEXT,
        entity_type=_TEXT,
        kyc_status=_TEXT,
    ),
    "managers": _build_schema(rm_id=_TEXT, partner_id=_TEXT, name=_TEXT, email=_TEXT),
    "partners": _build_schema(partner_id=_TEXT, partner_name=_TEXT, partner_type=_TEXT),
    "fund_closes": _build_schema(
        close_id=_TEXT,
        fund_id=_TEXT,
        fund_name=_TEXT,
        partner_id=_TEXT,
        close_number=IntegerType(),
        scheduled_close_date=DateType(),
        close_status=_TEXT,
        total_committed_aum=_LONG,
    ),
    "label_rules": _build_schema(
        rule_id=_LONG, keyword=_TEXT, canonical_partner_name=_TEXT
    ),
    "csv_records": _build_schema(record_id=_LONG, source_table=_TEXT, csv_text=_TEXT),
}

# Maps each mutable table to its change feed, which has one full row image per delivered update.
CHANGE_FEEDS = {
    "tickets": "ticket_updates",
    "investors": "investor_updates",
    "entities": "entity_updates",
    "managers": "manager_updates",
}
SCHEMAS |= {
    feed: StructType([*_CDC_METADATA, *SCHEMAS[table]])
    for table, feed in CHANGE_FEEDS.items()
}

# Tables that the help desk and the platform export with every snapshot.
EXPORT_TABLES = (
    "tickets",
    "investors",
    "entities",
    "managers",
    "partners",
    "fund_closes",
)

# All input tables required to build the model.
MODEL_INPUTS = (*EXPORT_TABLES, "label_rules")
