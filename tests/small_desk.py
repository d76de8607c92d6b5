"""Help desk test data small enough to verify by hand. All people and addresses are fictional."""

from datetime import date

from tests.tables import at


def _make_investor(investor_id, email, name, entity_id, manager_id):
    return (
        investor_id,
        investor_id,
        email,
        name,
        entity_id,
        "GB",
        at("2023-01-01"),
        manager_id,
    )


def _make_ticket(
    ticket_id,
    email,
    name,
    status_and_priority,
    created_at,
    resolved_at,
    tags,
    partner_label,
):
    status, priority = status_and_priority.split()
    timestamps = at(f"2024-{created_at}"), resolved_at and at(f"2024-{resolved_at}")
    return (
        ticket_id,
        email,
        name,
        "help",
        status,
        priority,
        *timestamps,
        tags,
        partner_label,
    )


TABLES = {
    "partners": [
        ("P1", " Alpha Wealth ", "wealth"),
        ("P2", "Beta Capital", "family"),
        ("P3", "Gamma Direct", "direct"),
    ],
    "label_rules": [
        (3, "delta", "Delta Advisors"),
        (2, "beta", "Beta Capital"),
        (1, "alpha", "Alpha Wealth"),
    ],
    "managers": [
        ("R1", "P1", " Rob Vale ", "Rob@A.test"),
        ("R2", "P2", "Dale Both", "both@b.test"),
    ],
    "entities": [
        ("E-1", " One Ltd ", "P1", "company", "approved"),
        ("E-2", "Two Trust", "P2", "trust", "pending"),
    ],
    "investors": [
        _make_investor("I1", "Ana@M.test", "Ana Ray", "E-1", "R1"),
        _make_investor("I2", "sam1@m.test", "Sam Lee", "E-1", None),
        _make_investor("I3", "sam2@m.test", "sam lee", "E-2", "R2"),
        _make_investor("I4", "both@b.test", "Dale Both", "E-2", None),
        _make_investor("I5", "orphan@m.test", "Oli Orr", "E-9", None),
    ],
    "tickets": [
        _make_ticket(
            1,
            " ANA@m.test ",
            "A",
            "resolved high",
            "01-05 10:59",
            "01-05 11:01",
            "kyc, id",
            "Beta",
        ),
        _make_ticket(
            2,
            "ana@h.test",
            " ana RAY ",
            "closed low",
            "01-06 09:00",
            "01-06 13:30",
            "kyc",
            None,
        ),
        _make_ticket(
            3, "rob@a.test", "Rob Vale", "open urgent", "01-07", None, None, None
        ),
        _make_ticket(
            4,
            "x@staff.example",
            "Ana Ray",
            "pending low",
            "01-08",
            None,
            "a,,a",
            "Beta/ALPHA",
        ),
        _make_ticket(
            5, "x@staff.test", "Dr Ana Ray", "open low", "02-01", None, "KYC", "delta"
        ),
        _make_ticket(
            6, "sam@h.test", "Sam Lee", "open medium", "02-02", None, "id", "beta"
        ),
        _make_ticket(
            7,
            "both@b.test",
            "D",
            "resolved high",
            "03-01 10:00",
            "03-01 10:59",
            "docs",
            None,
        ),
        _make_ticket(
            8, "nobody@h.test", "No Body", "open low", "03-02", None, "docs", "zzz"
        ),
        _make_ticket(9, None, "Ana Ray", "open low", "03-03", None, "docs", None),
        _make_ticket(
            10, "orphan@m.test", "Oli Orr", "open low", "03-04", None, "docs", None
        ),
        _make_ticket(
            11, "oli@h.test", "Oli Orr", "closed low", "02-03", None, "docs", "alpha"
        ),
    ],
    "fund_closes": [
        ("C1", "FB", " Fund B ", "P2", 1, date(2024, 2, 10), "cancelled", 100),
        ("C2", "FB", "Fund B", "P3", 1, date(2024, 4, 1), "completed", 2_000_000_000),
        ("C3", "FA", "Fund A", "P3", 1, date(2024, 4, 15), "upcoming", 2_000_000_000),
        ("C4", "FB", "Fund B", "P3", 2, date(2024, 4, 30), "upcoming", None),
        ("C5", "FC", None, None, 1, date(2024, 2, 20), "upcoming", 50),
    ],
}
