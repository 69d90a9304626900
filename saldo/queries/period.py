"""Business dates the jobs default to."""

import datetime as dt

# Date of the opening balance snapshot.
SEED_DATE = dt.date(2017, 12, 31)
# The business period loaded into the marts.
PERIOD_START = dt.date(2018, 1, 1)
PERIOD_END = dt.date(2018, 3, 31)
# Its calendar months, first and last day of each.
MONTHS = [
    (dt.date(2018, 1, 1), dt.date(2018, 1, 31)),
    (dt.date(2018, 2, 1), dt.date(2018, 2, 28)),
    (dt.date(2018, 3, 1), dt.date(2018, 3, 31)),
]
