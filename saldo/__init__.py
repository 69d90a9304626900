"""Daily account turnover and balance marts for a double-entry ledger, built on Spark.

The package turns postings, a versioned account table, exchange rates and an opening
balance snapshot into two date-partitioned marts: turnover per account and day, and the
closing balance per account and day, each in the account's currency and in roubles.
Everything is expressed with DataFrame operations so that Catalyst plans the work and
the cluster executes it; Python only builds plans and records run events.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming", "queries"]
