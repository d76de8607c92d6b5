"""Help desk domain constants and SQL predicates on ticket columns.

Statuses and priorities are never normalised, so every comparison is exact and case-sensitive.
"""

# Requester types, from highest to lowest match confidence.
INVESTOR = "investor"
MANAGER = "rm"
STAFF = "internal_staff"
NAME_MATCH = "personal_email_investor_match"
UNRESOLVED = "unresolved"
REQUESTER_TYPES = (INVESTOR, MANAGER, STAFF, NAME_MATCH, UNRESOLVED)

# Ticket priorities, from highest to lowest.
PRIORITIES = ("urgent", "high", "medium", "low")

# Ticket statuses, grouped by whether work is outstanding.
BACKLOG_STATUSES = ("open", "pending")
FINISHED_STATUSES = ("resolved", "closed")

# Fund close statuses.
CLOSE_STATUSES = ("upcoming", "completed", "cancelled")

IS_HIGH_OR_URGENT = "priority IN ('urgent', 'high')"
IS_BACKLOG = f"status IN {BACKLOG_STATUSES}"
IS_FINISHED = f"status IN {FINISHED_STATUSES}"
IS_EMAIL_MATCH = f"requester_type IN ('{INVESTOR}', '{MANAGER}')"
