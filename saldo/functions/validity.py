"""Validity tests for versioned rows with an inclusive [start, end] range.

Two readings of a missing end date exist and both are needed: the turnover load treats it
as "still valid" (open-ended), the opening balance and the balance load treat it as
"never matches" (closed).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from saldo.functions.types import OPEN_END


def valid_closed(day: Column, start: Column, end: Column) -> Column:
    """start <= day <= end; a NULL end never matches."""
    return (start <= day) & (day <= end) & end.isNotNull()


def valid_open(day: Column, start: Column, end: Column) -> Column:
    """start <= day <= end; a NULL end means still valid."""
    return (start <= day) & (day <= F.coalesce(end, F.lit(OPEN_END)))


def valid_on(day: Column, start: Column, end: Column, open_ended: bool) -> Column:
    return valid_open(day, start, end) if open_ended else valid_closed(day, start, end)
