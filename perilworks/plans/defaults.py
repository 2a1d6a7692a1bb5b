"""Default cycle parameters for jobs."""

from datetime import UTC, datetime

PERIOD = "202509"
CYCLE_TYPE = "Quarterly"
SERVER = "databridge-1"

# Reports take the current time as a parameter so that their results are reproducible.
AS_OF = datetime(2025, 10, 15, tzinfo=UTC)
