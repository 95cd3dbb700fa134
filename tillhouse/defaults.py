"""Default dates for job parameters. Jobs never read the system clock, so runs are reproducible."""

from datetime import UTC, date, datetime

HISTORY_START = date(2025, 2, 23)
REPORT_DATE = date(2025, 9, 30)
RUN_TIME = datetime(2025, 10, 1, tzinfo=UTC)
# Cutoffs for the first step of the two-step incremental jobs.
BOOKING_CUTOFF = datetime(2025, 7, 1, tzinfo=UTC)
EXPORT_CUTOFF = datetime(2025, 10, 12, tzinfo=UTC)
