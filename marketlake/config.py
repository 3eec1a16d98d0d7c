"""Defaults shared by the jobs.

The clock is a parameter: every job takes ``as_of`` (a date) and ``run_ts`` (a UTC timestamp)
so that all actions of one run agree and reruns are reproducible.
"""

from datetime import date, datetime, timezone

# Reporting date used for ages, tenure and recency.
AS_OF = date(2024, 7, 1)
# Load time stamped on bronze rows and dimension rows.
RUN_TS = datetime(2024, 7, 1, 0, 0, 0, tzinfo=timezone.utc)
# Lineage label of the operational database the extracts come from.
SOURCE_SYSTEM = "Oracle Production Database"
# First extract date of the incremental user batch in the merge jobs.
BATCH_SPLIT = datetime(2024, 6, 16, 0, 0, 0, tzinfo=timezone.utc)


def micros(ts: datetime) -> int:
    """Microseconds since the epoch of an aware datetime."""
    delta = ts - datetime(1970, 1, 1, tzinfo=timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds
