"""Default values for parameters shared across jobs."""

from datetime import date

# Email domains of the support team. Subdomains do not count as staff.
STAFF_DOMAINS = ("staff.example", "staff.test")

# Snapshot date. Jobs never read the system clock, so reruns are reproducible.
AS_OF = date(2026, 1, 1)

# Train/test cutoff: models are trained on data before this date and evaluated on the rest.
TRAIN_BEFORE = date(2025, 7, 1)
