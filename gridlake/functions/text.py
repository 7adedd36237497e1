"""Text expressions: regions, topics and readable byte sizes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TOPIC_PREFIX = "energy/meters"


def region(meter_id: Column | str) -> Column:
    """First character (code point) of the meter id as stored; '' for an empty id."""
    col = F.col(meter_id) if isinstance(meter_id, str) else meter_id
    return F.substring(col, 1, 1)


def topic_for(meter_id: Column | str, prefix: str = TOPIC_PREFIX) -> Column:
    """The topic a meter publishes on: ``<prefix>/<meter_id>``."""
    col = F.col(meter_id) if isinstance(meter_id, str) else meter_id
    return F.concat(F.lit(prefix + "/"), col)


# Units of pretty_size, in order, each 1024 times the one before.
SIZE_UNITS = ["kB", "MB", "GB", "TB"]


def pretty_size(num_bytes: Column | str) -> Column:
    """Readable size in base 1024, switching unit at about 10 of the next one.

    Below 10240 the text is ``'<b> bytes'``. Otherwise ``h = b // 512`` (half
    kilobytes) is divided by 1024 while it is at least 20480 and a larger unit
    remains, and the text is ``(h + 1) // 2`` with the unit reached, which
    rounds half up.
    """
    b = (F.col(num_bytes) if isinstance(num_bytes, str) else num_bytes).cast("long")
    h = F.floor(b / 512).cast("long")
    choice = None
    for steps in range(len(SIZE_UNITS) - 1, -1, -1):
        scaled = h
        for _ in range(steps):
            scaled = F.floor(scaled / 1024).cast("long")
        text = F.concat((F.floor((scaled + 1) / 2)).cast("long").cast("string"), F.lit(" " + SIZE_UNITS[steps]))
        if steps == len(SIZE_UNITS) - 1:
            choice = text
        else:
            limit = 20480 * (1024**steps)
            choice = F.when(h < F.lit(limit), text).otherwise(choice)
    return F.when(b < 10240, F.concat(b.cast("string"), F.lit(" bytes"))).otherwise(choice)
