"""Points in time given to jobs (``now``), as timestamp literals.

Stored timestamps are UTC instants. A ``now`` given without a zone is read as
UTC, so the result does not depend on the machine's or the session's time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def instant(value: dt.datetime | str | Column) -> Column:
    """A timestamp literal for ``value``; one without a zone is taken as UTC. A column stays as it is."""
    if isinstance(value, Column):
        return value
    moment = value if isinstance(value, dt.datetime) else dt.datetime.fromisoformat(str(value))
    if moment.tzinfo is None:
        moment = moment.replace(tzinfo=dt.timezone.utc)
    return F.lit(moment).cast("timestamp")
