"""Ten-minute time slots.

A day has 144 slots.  Slot ``n`` covers minutes ``[(n-1)*10, n*10)`` after
midnight, so ``slot = floor((hour*60 + minute) / 10) + 1``.  The slot key is
the day as ``yyyy-MM-dd``, a hyphen, and the slot number without padding,
e.g. ``2025-02-03-7``.  Because the number is unpadded the key does not sort
in time order; sort by ``(day, slot)`` instead.

The legacy numbering reproduces an older parser that read times with a
12-hour clock: hour 12 is read as hour 0, and the first slot of the day is
numbered 0 while later slots are ``q + 1`` (``q`` the zero-based slot), so
slot 1 never occurs and 12:00-12:59 fold into the midnight hour.

Everything here is a plain Column expression, so it stays inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exact text layout of a valid time: date, one space, 24-hour clock.
TIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"

SLOTS_PER_DAY = 144


def parse_time(text: Column | str) -> Column:
    """``TIMESTAMP_NTZ`` for text exactly ``yyyy-MM-dd HH:mm:ss`` naming a real time, else null.

    The layout is checked with a regular expression; the calendar check
    (month lengths, hour < 24, ...) comes from a ``try_cast``, which yields
    null instead of failing under ANSI mode.
    """
    c = F.col(text) if isinstance(text, str) else text
    return F.when(c.rlike(TIME_PATTERN), c.try_cast("timestamp_ntz"))


def slot_of(ts: Column | str) -> Column:
    """Slot number 1..144 of a timestamp."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return (F.floor((F.hour(c) * 60 + F.minute(c)) / 10) + 1).cast("int")


def legacy_slot_of(ts: Column | str) -> Column:
    """Slot number under the legacy 12-hour reading (0, 2..144; never 1)."""
    c = F.col(ts) if isinstance(ts, str) else ts
    hour = F.hour(c)
    hour12 = F.when(hour == 12, F.lit(0)).otherwise(hour)
    q = F.floor((hour12 * 60 + F.minute(c)) / 10).cast("int")
    return F.when(q == 0, F.lit(0)).otherwise(q + 1).cast("int")


def slot_key(day: Column | str, slot: Column | str) -> Column:
    """``yyyy-MM-dd-N`` from a date column and a slot number."""
    d = F.col(day) if isinstance(day, str) else day
    s = F.col(slot) if isinstance(slot, str) else slot
    return F.concat_ws("-", F.date_format(d, "yyyy-MM-dd"), s.cast("string"))
