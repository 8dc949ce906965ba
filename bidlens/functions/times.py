"""Request-time parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

REQUEST_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
_REQUEST_TIME_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def request_time(c: Column) -> Column:
    """Timestamp of text exactly shaped ``yyyy-MM-dd HH:mm:ss`` naming a real time, else NULL.

    ``''``, ``0000-00-00 00:00:00`` and ``2026/03/02 10:00:00`` all give NULL.
    """
    return F.when(c.rlike(_REQUEST_TIME_SHAPE), F.try_to_timestamp(c, F.lit(REQUEST_TIME_FORMAT)))
