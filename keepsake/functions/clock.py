"""The clock: one time value per query, or an injected one for repeatable runs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def current_time(clock: dt.datetime | str | None = None) -> Column:
    """A ``timestamp_ntz`` column equal on every row of a query.

    Without a clock this is ``localtimestamp()``, which Catalyst folds to one
    literal when the query is planned; with a clock it is that literal.
    """
    if clock is None:
        return F.localtimestamp()
    return F.lit(clock).cast("timestamp_ntz")


def ts(value: str) -> dt.datetime:
    """Parse ``YYYY-MM-DD HH:MM:SS`` into a naive datetime."""
    return dt.datetime.fromisoformat(value)
