"""Default job dates, specific to the shop's July 2026 backfill. Override them for other runs.

The CLI uses the current time as the load timestamp instead.
"""

from datetime import UTC, date, datetime

# When the warehouse was initialised from the stored tables, and when the next two weeks of feeds were loaded.
OPENING_TIME = datetime(2026, 7, 1, tzinfo=UTC)
RUN_TIME = datetime(2026, 7, 15, tzinfo=UTC)

# The date on which a sender formatted its order amounts with decimal commas.
FAULTY_DELIVERY = date(2026, 7, 8)
# A single upload that was sent in error.
FAULTY_UPLOAD = 70001

# Inactive customers with no activity since this cutoff are erased.
RETENTION_CUTOFF = datetime(2026, 5, 1, tzinfo=UTC)

# The last batch date loaded before the erasure, and an earlier batch later found to be faulty in all feeds.
ERASURE_DATE = date(2026, 7, 7)
FAULTY_BATCH_DATE = date(2026, 7, 1)
