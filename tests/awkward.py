"""Randomly generated source tables with a high rate of edge cases.

Values are drawn from small pools, so key collisions are frequent, and the data is skewed: a third
of the rows share one hot value. All names, addresses and malformed CSV records are synthetic.
"""

import random
from datetime import timedelta

from tests.tables import at

_PADDING = ["", "", "", " ", "\N{NO-BREAK SPACE}", "\N{IDEOGRAPHIC SPACE} ", "\t"]
_GIVEN_NAMES = [
    "Ana",
    "Anna",
    "Naa",
    "Bo",
    "Zoë",
    "Zoe\N{COMBINING DIAERESIS}",
    "Юля",
    "😀",
]
_SURNAMES = ["Lund", "Lnud", "Lunde", "Ek"]
_DOMAINS = ["m.test"] * 6 + [
    "staff.test",
    "staff.example",
    "it.staff.test",
    "staffxtest",
]
_LABELS = "alpha|Beta/alpha|alpah ltd|twin|gone|100%|10|o'd\\${x}|béta|".split("|")
_TAGS = [
    "kyc",
    "KYC",
    "fees",
    "tax",
    "",
    "é",
    "😀",
    "\N{FULLWIDTH LATIN SMALL LETTER A}",
]
_SUBJECTS = ["help", "help ", "", 'a "close", \\', "two\r\nlines\n", "#1"]
_STATUSES = ["open", "pending", "resolved", "closed", "Open", "deleted"]
_PRIORITIES = ["urgent", "high", "medium", "low", "High"]

# DST transitions, month/year boundaries and cut-off dates, with offsets around each threshold.
_BASE_TIMESTAMPS = [
    "2024-03-31 00:55",
    "2024-10-27 00:55",
    "2025-06-30 23:50",
    "2025-12-31 23:59:59.5",
]
_OFFSET_SECONDS = [
    0,
    0,
    0.6,
    300,
    600,
    600.5,
    1200,
    1800,
    3600,
    172_800,
    172_800.5,
    345_600,
    -4000,
]

_CSV_TEXT = [
    "a",
    "",
    '""',
    '"a,b"',
    '"say ""hi"""',
    '"x\ny"',
    " p ",
    "\\",
    '"\\"',
    '""""',
    "😀",
]
_CSV_MALFORMED_TEXT = ['"open', 'a"b', '"a"b', "x\ny", "x\r", ' "a"', "a,b", '"""']
_CSV_NUMBERS = ["7", "-7", "007", '"8"', "2147483648"]
_CSV_BAD_NUMBERS = [
    "",
    "+7",
    " 7",
    "7.0",
    "1e3",
    "٧",
    "9223372036854775808",
    '"7\n"',
    "-",
]
_CSV_DATES = ["2024-02-29", "0999-01-01", '"2025-03-04"', ""]
_CSV_TIMES = [*_CSV_DATES, "2024-03-31 01:30:00", "2025-03-04T23:59:59"]
_CSV_BAD_TIMES = [
    "2025-02-29",
    "2025-3-4",
    "2025-03",
    "2025-03-04 24:00:00",
    "2025-03-04 09:15",
]


def tables(seed: int, num_tickets: int = 400) -> dict[str, list[tuple]]:
    """Generate rows for every source table. Only key constraints are guaranteed to hold."""
    generator = _EdgeCaseGenerator(seed)
    updates = [generator.update(key, num_tickets) for key in range(num_tickets)]
    rows_by_table = {
        "partners": [
            ("P0", " Alpha ", "direct"),
            ("P1", "Beta", None),
            ("P3", "Twin", "bank"),
            ("P2", "Twin\N{NO-BREAK SPACE}", "bank"),
            ("P4", None, "bank"),
            ("P9", "O'd\\${x}", "bank"),
        ],
        "label_rules": [
            (9, "beta", "Beta"),
            (2, "alpha", "Alpha"),
            (3, "twin", "Twin"),
            (4, "gone", "Nobody"),
            (5, "0%", "Beta"),
            (6, "'d\\${x}", "O'd\\${x}"),
            (7, "twin", "Alpha"),
            (-1, "Beta", "Alpha"),
        ],
        "managers": [generator.manager(key) for key in range(8)],
        "entities": [generator.entity(key) for key in range(12)],
        "investors": [generator.investor(key) for key in range(45)],
        "tickets": [generator.ticket(key) for key in range(num_tickets)],
        "fund_closes": [generator.close(key) for key in range(70)],
        "ticket_updates": updates + generator.sample(updates, num_tickets // 10),
        "csv_records": [generator.csv_record(key) for key in range(num_tickets)],
    }
    return rows_by_table | {
        "investor_updates": generator.feed(generator.investor, records=50, versions=60),
        "entity_updates": generator.feed(generator.entity, records=14, versions=15),
        "manager_updates": generator.feed(generator.manager, records=10, versions=10),
    }


class _EdgeCaseGenerator(random.Random):
    def pick(self, values):
        """Return the first value a third of the time, occasionally None, else a random value."""
        draw = self.random()
        return None if draw < 0.07 else values[0] if draw < 0.4 else self.choice(values)

    def dirty(self, text):
        if text is None:
            return None
        cased_text = text.upper() if self.random() < 0.2 else text
        return self.choice(_PADDING[:-1]) + cased_text + self.choice(_PADDING)

    def key(self, prefix, num_keys):
        return self.pick([f"{prefix}{i}" for i in range(num_keys)] + [""])

    def email(self, mailboxes=30):
        addresses = [f"u{i}@{_DOMAINS[i % len(_DOMAINS)]}" for i in range(mailboxes)]
        return self.dirty(self.pick([*addresses, ""]))

    def name(self, templates=("{} {}",)):
        template = self.choice(templates)
        names = [
            template.format(given_name, surname)
            for given_name in _GIVEN_NAMES
            for surname in _SURNAMES
        ]
        return self.dirty(self.pick([*names, "", "a", "b"]))

    def moment(self):
        offset_days = self.choice([0, 0, 0, -7, self.randrange(-70, 15)])
        return at(self.choice(_BASE_TIMESTAMPS)) + timedelta(
            offset_days, self.choice(_OFFSET_SECONDS)
        )

    def maybe(self, value, probability=0.9):
        return value if self.random() < probability else None

    def entity(self, key):
        kyc_status = self.pick(["approved", "pending", "Approved"])
        return (
            f"E{key}",
            self.name(),
            self.key("P", 7),
            self.pick(["trust", "firm", ""]),
            kyc_status,
        )

    def manager(self, key):
        return (f"R{key}", self.key("P", 7), self.name(), self.email())

    def investor(self, key):
        user_id = self.choice([None, "", f"U{key}", f"U{key + 1}"])
        account_fields = (
            self.key("E", 14),
            "GB",
            self.maybe(self.moment()),
            self.key("R", 10),
        )
        return (f"I{key}", user_id, self.email(), self.name(), *account_fields)

    def ticket(self, key):
        name_templates = ["{} {}"] * 6 + [
            "Dr. {} {}",
            "Mrs  {1} , {0}",
            "Drew {1}",
            "{1},{0},",
        ]
        created_at = self.moment()
        resolved_at = created_at + timedelta(seconds=self.choice(_OFFSET_SECONDS))
        tag_values = self.choices(_TAGS, k=self.randrange(5))
        tags = ",".join(self.choice(_PADDING) + tag for tag in tag_values)
        return (
            2**33 + key,
            self.email(mailboxes=70),
            self.name(name_templates),
            self.pick(_SUBJECTS),
            self.pick(_STATUSES),
            self.pick(_PRIORITIES),
            self.maybe(created_at),
            self.maybe(resolved_at, 0.6),
            self.maybe(tags),
            self.dirty(self.pick(_LABELS)),
        )

    def close(self, key):
        return (
            f"C{key}",
            self.key("F", 5),
            self.dirty(self.pick(["Fund B", "Fund A", "Élan", ""])),
            self.key("P", 7),
            self.pick([1, 2, -3]),
            self.maybe(self.moment().date()),
            self.pick(["upcoming", "completed", "cancelled", "Upcoming"]),
            self.pick([5_000_000_000, 0, -1_000_000, self.randrange(10**9)]),
        )

    def update(self, key, num_tickets):
        ticket_key = self.pick(range(num_tickets - 40, num_tickets + 20)) or 0
        is_deleted = self.pick([False, False, True])
        return (
            key * 7919 % 10007,
            self.moment(),
            self.moment(),
            is_deleted,
            *self.ticket(ticket_key),
        )

    def feed(self, record_factory, records, versions):
        def build_update(key):
            metadata = (key * 7919 % 10007, self.moment(), self.moment())
            return (
                *metadata,
                self.pick([False, True]),
                *record_factory(self.pick(range(records)) or 0),
            )

        rows = [build_update(key) for key in range(versions)]
        return rows + self.sample(rows, 3)

    def csv_record(self, key):
        text = (_CSV_TEXT, _CSV_MALFORMED_TEXT)
        number = (_CSV_NUMBERS, _CSV_BAD_NUMBERS)
        timestamp = (_CSV_TIMES, _CSV_BAD_TIMES)
        date = (_CSV_DATES, _CSV_TIMES + _CSV_BAD_TIMES)
        table, header, column_pools = self.choice(
            [
                (
                    "tickets",
                    "ticket_id",
                    [number, *[text] * 5, timestamp, timestamp, text, text],
                ),
                (
                    "fund_closes",
                    '"close_id"',
                    [*[text] * 4, number, date, text, number],
                ),
            ]
        )
        fields = [
            self.choice(
                invalid
                if self.random() < (0.03 if valid is _CSV_TEXT else 0.2)
                else valid
            )
            for valid, invalid in column_pools
        ]
        edge_cases = [None, "", ",".join([header, *fields[1:]]), ",".join(fields[1:])]
        record = self.choice(edge_cases) if self.random() < 0.1 else ",".join(fields)
        return (key, table if self.random() < 0.97 else table.upper(), record)
