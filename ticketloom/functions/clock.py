"""Date and time arithmetic on timezone-naive timestamps.

These helpers avoid ``date_trunc`` and ``timestampdiff``, which convert through the session time
zone and return incorrect results around daylight saving transitions.
"""


def parse_timestamp(column: str) -> str:
    """Parse a string column as a full date with optional time. Malformed values fail the job."""
    has_full_date = f"{column} RLIKE '^ *[0-9]{{4}}-[0-9]{{1,2}}-[0-9]'"
    error = f"raise_error(concat('{column} is no time or date: ', {column}))"
    parsed = f"TRY_CAST(if({has_full_date}, {column}, NULL) AS TIMESTAMP_NTZ)"
    return f"if({column} IS NULL, NULL, coalesce({parsed}, {error}))"


def day_of(timestamp: str) -> str:
    """Cast a timestamp to a date."""
    return f"CAST({timestamp} AS DATE)"


def month_of(timestamp: str) -> str:
    """Return the first day of the month for a timestamp or date."""
    return f"trunc({day_of(timestamp)}, 'month')"


def month_start(timestamp: str) -> str:
    """Return midnight on the first day of the month for a timestamp or date."""
    return f"CAST({month_of(timestamp)} AS TIMESTAMP_NTZ)"


def days_between(start: str, end: str) -> str:
    """Count calendar days from ``start`` to ``end``, ignoring the time of day."""
    return f"datediff({day_of(end)}, {day_of(start)})"


def months_between(start: str, end: str) -> str:
    """Count calendar months from ``start`` to ``end``, ignoring the day of the month."""
    return f"((year({end}) - year({start})) * 12 + month({end}) - month({start}))"


def hour_boundaries_between(start: str, end: str) -> str:
    """Count hour boundaries crossed (signed): 10:59 to 11:01 is 1, 10:00 to 10:59 is 0."""
    return f"({days_between(start, end)} * 24L + hour({end}) - hour({start}))"


def whole_seconds_between(start: str, end: str) -> str:
    """Return the seconds from ``start`` to ``end``, truncated to an integer."""
    return f"CAST({end} - {start} AS BIGINT)"
