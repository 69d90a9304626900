"""Data-quality diagnostics: rows and versions that would load oddly or fail a load."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from saldo.functions.calendar import day_range
from saldo.functions.types import ASSET, BALANCE_MART, LIABILITY, TURNOVER_MART, as_date
from saldo.functions.validity import valid_closed, valid_open
from saldo.operators.bounded import broadcast_if_small
from saldo.operators.checks import key_violations
from saldo.operators.rates import daily_rates
from saldo.operators.turnover import account_turnover, posting_legs
from saldo.operators.versions import account_days, overlapping_versions
from saldo.sources.workspace import new_workspace, stage
from saldo.queries.loads import PERIOD_TURNOVER_SQL
from saldo.queries.period import PERIOD_END, PERIOD_START, SEED_DATE
from saldo.sources.schemas import columns, POSTINGS
from saldo.sources.tables import Ledger

# Postings with their reasons, as the quarantine table stores them.
FLAGGED = StructType(POSTINGS.fields + [StructField("reasons", ArrayType(StringType(), False), True)])

# Small directories (currencies, ledger chart) are broadcast below this many rows.
DIRECTORY_ROWS = 100_000


def _reasons(*pairs: tuple[Column, str]) -> Column:
    """An array of the reason names whose condition holds, in the given order."""
    arr = F.array(*[F.when(cond, F.lit(name)) for cond, name in pairs])
    return F.filter(arr, lambda x: x.isNotNull())


def _strip(c: Column) -> Column:
    """Remove leading and trailing white space of any kind."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def unknown_accounts(postings: DataFrame, accounts: DataFrame) -> DataFrame:
    """Distinct non-NULL accounts named by postings that have no version at all."""
    named = posting_legs(postings).where(F.col("account_rk").isNotNull()).select("account_rk").distinct()
    return named.join(accounts.select("account_rk"), "account_rk", "left_anti")


def flag_postings(
    postings: DataFrame, accounts: DataFrame, start=PERIOD_START, end=PERIOD_END, unknown: DataFrame | None = None
) -> DataFrame:
    """Every posting with its array of reasons (empty when it can be booked in full).

    Unknown accounts are found on the distinct named accounts, so the raw postings only
    meet a set of account keys, broadcast when it is small. `unknown` may be passed in
    when it was computed already.
    """
    unknown = unknown_accounts(postings, accounts) if unknown is None else unknown
    unknown = broadcast_if_small(unknown.select("account_rk"), 5_000_000)
    uc = unknown.select(F.col("account_rk").alias("_uc"))
    ud = unknown.select(F.col("account_rk").alias("_ud"))
    joined = postings.join(uc, postings["credit_account_rk"] == uc["_uc"], "left").join(
        ud, F.col("debet_account_rk") == ud["_ud"], "left"
    )
    start, end = as_date(start), as_date(end)
    reasons = _reasons(
        (~F.col("oper_date").between(F.lit(start), F.lit(end)), "outside_period"),
        (F.col("credit_account_rk").isNull(), "null_credit_account"),
        (F.col("debet_account_rk").isNull(), "null_debet_account"),
        (F.col("credit_amount").isNull(), "null_credit_amount"),
        (F.col("debet_amount").isNull(), "null_debet_amount"),
        (F.col("_uc").isNotNull(), "unknown_credit_account"),
        (F.col("_ud").isNotNull(), "unknown_debet_account"),
    )
    return joined.select(*columns(POSTINGS), reasons.alias("reasons"))


def quarantine_postings(postings: DataFrame, accounts: DataFrame, out_root: str, start=PERIOD_START, end=PERIOD_END) -> dict:
    """Write bookable postings to `clean_postings`, the rest, with reasons, to
    `quarantined_postings`, and the number of rows per reason to `reason_counts` under
    out_root (none may exist yet); return those numbers."""
    # Only the small set of unknown accounts is staged; the two outputs are then two
    # map-only passes over the postings instead of a staged copy of the whole table.
    unknown = stage(unknown_accounts(postings, accounts))
    flagged = flag_postings(postings, accounts, start, end, unknown)
    flagged.where(F.size("reasons") == 0).drop("reasons").write.parquet(f"{out_root}/clean_postings")
    flagged.where(F.size("reasons") > 0).write.parquet(f"{out_root}/quarantined_postings")
    quarantined = flagged.sparkSession.read.parquet(f"{out_root}/quarantined_postings")
    counts = quarantined.select(F.explode("reasons").alias("reason")).groupBy("reason").count()
    counts.write.parquet(f"{out_root}/reason_counts")
    return {r["reason"]: r["count"] for r in flagged.sparkSession.read.parquet(f"{out_root}/reason_counts").collect()}


def posting_validation(spark: SparkSession, root: str, start=PERIOD_START, end=PERIOD_END) -> DataFrame:
    """Quarantine the postings that cannot be booked in full; return them with reasons."""
    ledger = Ledger(spark, root)
    out = new_workspace(spark, "posting-validation")
    quarantine_postings(ledger.postings, ledger.accounts, out, start, end)
    return spark.read.schema(FLAGGED).parquet(f"{out}/quarantined_postings")


POSTING_VALIDATION_SQL = """
WITH known AS (SELECT DISTINCT account_rk FROM md_account_d),
r AS (
  SELECT p.*, list_filter([
      CASE WHEN NOT (oper_date BETWEEN DATE '2018-01-01' AND DATE '2018-03-31') THEN 'outside_period' END,
      CASE WHEN credit_account_rk IS NULL THEN 'null_credit_account' END,
      CASE WHEN debet_account_rk IS NULL THEN 'null_debet_account' END,
      CASE WHEN credit_amount IS NULL THEN 'null_credit_amount' END,
      CASE WHEN debet_amount IS NULL THEN 'null_debet_amount' END,
      CASE WHEN credit_account_rk IS NOT NULL AND credit_account_rk NOT IN (SELECT account_rk FROM known) THEN 'unknown_credit_account' END,
      CASE WHEN debet_account_rk IS NOT NULL AND debet_account_rk NOT IN (SELECT account_rk FROM known) THEN 'unknown_debet_account' END
    ], lambda x: x IS NOT NULL) AS reasons
  FROM ft_posting_f p
)
SELECT * FROM r WHERE len(reasons) > 0
"""


def duplicate_postings(spark: SparkSession, root: str) -> DataFrame:
    """Postings repeated with identical values, with their number of copies."""
    p = Ledger(spark, root).postings
    return p.groupBy(*p.columns).agg(F.count(F.lit(1)).alias("n_copies")).where(F.col("n_copies") > 1)


DUPLICATE_POSTINGS_SQL = """
SELECT oper_date, credit_account_rk, debet_account_rk, credit_amount, debet_amount, count(*) AS n_copies
FROM ft_posting_f GROUP BY ALL HAVING count(*) > 1
"""


def orphan_turnover(spark: SparkSession, root: str, start=PERIOD_START, end=PERIOD_END) -> DataFrame:
    """Turnover rows whose account has no closed-end version valid that day, with why."""
    ledger = Ledger(spark, root)
    # Versions are few beside account-days: hashing them spares a sort of all turnover.
    accounts = ledger.accounts.hint("shuffle_hash")
    t = account_turnover(ledger.postings, accounts, ledger.rates, start, end)
    v = accounts.select(
        F.col("account_rk").alias("_a"), F.col("data_actual_date").alias("_s"), F.col("data_actual_end_date").alias("_e")
    )
    # Turnover with a valid version goes first, so only orphans are grouped.
    valid = (t["account_rk"] == v["_a"]) & valid_closed(t["on_date"], v["_s"], v["_e"])
    orphans = t.join(v, valid, "left_anti")
    joined = orphans.join(v, orphans["account_rk"] == v["_a"], "left")
    amounts = ["credit_amount", "debet_amount", "credit_amount_rub", "debet_amount_rub"]
    per_row = joined.groupBy("on_date", "account_rk", *amounts).agg(
        F.count("_a").alias("n_versions"),
        F.max(F.coalesce(F.col("_e").isNull() & (F.col("_s") <= F.col("on_date")), F.lit(False))).alias("open_started"),
    )
    reason = (
        F.when(F.col("n_versions") == 0, "no_version").when(F.col("open_started"), "open_end").otherwise("not_valid")
    )
    return per_row.select("on_date", "account_rk", *amounts, reason.alias("reason"))


def account_version_overlaps(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of versions of one account whose validity ranges share a day.

    `overlapping_versions` keeps, in linear window passes, only the versions that overlap
    something; only those meet in the self-join on account_rk, so accounts without
    overlaps cost no pairwise comparison.
    """
    far = F.lit(dt.date(9999, 12, 31))
    accounts = Ledger(spark, root).accounts.select("account_rk", "data_actual_date", "data_actual_end_date")
    # A version that ends before it starts holds on no day.
    flagged = overlapping_versions(accounts.where("data_actual_end_date is null or data_actual_end_date >= data_actual_date"))
    x, y = flagged.alias("x"), flagged.alias("y")
    end_x = F.coalesce(F.col("x.data_actual_end_date"), far)
    end_y = F.coalesce(F.col("y.data_actual_end_date"), far)
    ordered = (F.col("x.data_actual_date") < F.col("y.data_actual_date")) | (
        (F.col("x.data_actual_date") == F.col("y.data_actual_date")) & (F.col("x._id") < F.col("y._id"))
    )
    cond = (F.col("x.account_rk") == F.col("y.account_rk")) & ordered & (F.col("y.data_actual_date") <= end_x)
    pairs = x.join(y, cond, "inner")
    both_open = F.col("x.data_actual_end_date").isNull() & F.col("y.data_actual_end_date").isNull()
    return pairs.select(
        F.col("x.account_rk").alias("account_rk"),
        F.col("x.data_actual_date").alias("start_1"),
        F.col("y.data_actual_date").alias("start_2"),
        F.col("y.data_actual_date").alias("overlap_from"),
        F.when(~both_open, F.least(end_x, end_y)).alias("overlap_to"),
    )


ACCOUNT_VERSION_OVERLAPS_SQL = """
SELECT x.account_rk, x.data_actual_date AS start_1, y.data_actual_date AS start_2, y.data_actual_date AS overlap_from,
  CASE WHEN x.data_actual_end_date IS NULL AND y.data_actual_end_date IS NULL THEN NULL
       ELSE least(coalesce(x.data_actual_end_date, DATE '9999-12-31'), coalesce(y.data_actual_end_date, DATE '9999-12-31')) END AS overlap_to
FROM md_account_d x JOIN md_account_d y ON x.account_rk = y.account_rk AND x.data_actual_date < y.data_actual_date
  AND y.data_actual_date <= coalesce(x.data_actual_end_date, DATE '9999-12-31')
WHERE coalesce(x.data_actual_end_date >= x.data_actual_date, true) AND coalesce(y.data_actual_end_date >= y.data_actual_date, true)
"""


def account_version_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Holes between consecutive versions of an account, where balances restart from zero."""
    a = Ledger(spark, root).accounts
    w = Window.partitionBy("account_rk").orderBy("data_actual_date")
    prev_end = F.lag("data_actual_end_date").over(w)
    rows = a.select("account_rk", "data_actual_date", prev_end.alias("prev_end"))
    gaps = rows.where(F.col("prev_end").isNotNull() & (F.col("data_actual_date") > F.date_add("prev_end", 1)))
    return gaps.select(
        "account_rk",
        F.date_add("prev_end", 1).alias("gap_from"),
        F.date_sub("data_actual_date", 1).alias("gap_to"),
        (F.datediff(F.date_sub("data_actual_date", 1), F.date_add("prev_end", 1)) + 1).cast("int").alias("gap_days"),
    )


ACCOUNT_VERSION_GAPS_SQL = """
WITH o AS (
  SELECT account_rk, data_actual_date,
    lag(data_actual_end_date) OVER (PARTITION BY account_rk ORDER BY data_actual_date) AS prev_end
  FROM md_account_d
)
SELECT account_rk, prev_end + 1 AS gap_from, data_actual_date - 1 AS gap_to,
  CAST((data_actual_date - 1) - (prev_end + 1) + 1 AS INTEGER) AS gap_days
FROM o WHERE prev_end IS NOT NULL AND data_actual_date > prev_end + 1
"""


def rate_start_ties(spark: SparkSession, root: str) -> DataFrame:
    """Currencies with several rate rows starting on one day, and the rate chosen."""
    r = Ledger(spark, root).rates
    return (
        r.groupBy("currency_rk", "data_actual_date")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct("reduced_course").alias("n_rates"),
            F.max("reduced_course").alias("chosen_rate"),
        )
        .where(F.col("n_rows") > 1)
    )


RATE_START_TIES_SQL = """
SELECT currency_rk, data_actual_date, count(*) AS n_rows, count(DISTINCT reduced_course) AS n_rates,
       max(reduced_course) AS chosen_rate
FROM md_exchange_rate_d GROUP BY ALL HAVING count(*) > 1
"""


def _rate_days(rates: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Each rate row expanded to the days of [start, end] it is in force (NULL end: no end)."""
    first = F.greatest(F.col("data_actual_date"), F.lit(start))
    last = F.least(F.coalesce(F.col("data_actual_end_date"), F.lit(end)), F.lit(end))
    return rates.select(
        "currency_rk", F.explode(day_range(first, last)).alias("on_date"), F.col("data_actual_end_date").isNotNull().alias("closed")
    )


def rate_overlaps(spark: SparkSession, root: str, start=SEED_DATE, end=PERIOD_END) -> DataFrame:
    """Days on which a currency has more than one rate row in force."""
    days = _rate_days(Ledger(spark, root).rates, as_date(start), as_date(end))
    return (
        days.groupBy("currency_rk", "on_date")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.count(F.when(F.col("closed"), 1)).alias("closed_rows"))
        .where(F.col("n_rows") > 1)
    )


RATE_OVERLAPS_SQL = """
SELECT r.currency_rk, CAST(d AS DATE) AS on_date, count(*) AS n_rows, count(r.data_actual_end_date) AS closed_rows
FROM md_exchange_rate_d r, range(DATE '2017-12-31', DATE '2018-04-01', INTERVAL 1 DAY) t(d)
WHERE CAST(d AS DATE) BETWEEN r.data_actual_date AND coalesce(r.data_actual_end_date, DATE '9999-12-31')
GROUP BY ALL HAVING count(*) > 1
"""


def rate_gaps(spark: SparkSession, root: str, start=PERIOD_START, end=PERIOD_END) -> DataFrame:
    """Days on which a currency has no rate in force, with the age of the as-of rate."""
    start, end = as_date(start), as_date(end)
    rates = Ledger(spark, root).rates
    grid = rates.select("currency_rk").distinct().select("currency_rk", F.explode(day_range(F.lit(start), F.lit(end))).alias("on_date"))
    covered = _rate_days(rates, start, end).select("currency_rk", "on_date")
    gaps = grid.join(covered, ["currency_rk", "on_date"], "left_anti")
    asof = daily_rates(rates, start, end).select("currency_rk", "on_date", F.col("rate_start").alias("asof_start"))
    return gaps.join(asof, ["currency_rk", "on_date"], "left").select(
        "currency_rk", "on_date", "asof_start", F.datediff("on_date", "asof_start").cast("int").alias("stale_days")
    )


RATE_GAPS_SQL = """
WITH grid AS (
  SELECT c.currency_rk, CAST(d AS DATE) AS on_date
  FROM (SELECT DISTINCT currency_rk FROM md_exchange_rate_d) c, range(DATE '2018-01-01', DATE '2018-04-01', INTERVAL 1 DAY) t(d)
)
SELECT g.currency_rk, g.on_date,
  (SELECT max(r.data_actual_date) FROM md_exchange_rate_d r WHERE r.currency_rk = g.currency_rk AND r.data_actual_date <= g.on_date) AS asof_start,
  CAST(g.on_date - (SELECT max(r.data_actual_date) FROM md_exchange_rate_d r WHERE r.currency_rk = g.currency_rk AND r.data_actual_date <= g.on_date) AS INTEGER) AS stale_days
FROM grid g
WHERE NOT EXISTS (SELECT 1 FROM md_exchange_rate_d r WHERE r.currency_rk = g.currency_rk
  AND g.on_date BETWEEN r.data_actual_date AND coalesce(r.data_actual_end_date, DATE '9999-12-31'))
"""


def snapshot_anomalies(spark: SparkSession, root: str, seed=SEED_DATE) -> DataFrame:
    """Opening snapshot rows that will seed the balance mart oddly, with reasons."""
    ledger = Ledger(spark, root)
    s = ledger.snapshot
    v = ledger.accounts.select(
        F.col("account_rk").alias("_a"),
        F.col("data_actual_date").alias("_s"),
        F.col("data_actual_end_date").alias("_e"),
        F.col("currency_rk").alias("_c"),
    )
    joined = s.join(v, s["account_rk"] == v["_a"], "left")
    valid = F.coalesce(valid_open(F.col("on_date"), F.col("_s"), F.col("_e")), F.lit(False))
    per_row = joined.groupBy(*s.columns).agg(
        F.count("_a").alias("n_versions"),
        F.max(valid).alias("any_valid"),
        F.max(valid & ~F.col("_c").eqNullSafe(F.col("currency_rk"))).alias("mismatch"),
    )
    reasons = _reasons(
        (F.col("on_date") != F.lit(as_date(seed)), "not_seed_date"),
        (F.col("balance_out").isNull(), "null_balance"),
        (F.col("n_versions") == 0, "no_account"),
        ((F.col("n_versions") > 0) & ~F.col("any_valid"), "not_valid"),
        (F.coalesce(F.col("mismatch"), F.lit(False)), "currency_mismatch"),
    )
    return per_row.select(*s.columns, reasons.alias("reasons")).where(F.size("reasons") > 0)


SNAPSHOT_ANOMALIES_SQL = """
WITH r AS (
  SELECT s.*, list_filter([
    CASE WHEN s.on_date <> DATE '2017-12-31' THEN 'not_seed_date' END,
    CASE WHEN s.balance_out IS NULL THEN 'null_balance' END,
    CASE WHEN NOT EXISTS (SELECT 1 FROM md_account_d a WHERE a.account_rk = s.account_rk) THEN 'no_account' END,
    CASE WHEN EXISTS (SELECT 1 FROM md_account_d a WHERE a.account_rk = s.account_rk)
          AND NOT EXISTS (SELECT 1 FROM md_account_d a WHERE a.account_rk = s.account_rk
              AND s.on_date BETWEEN a.data_actual_date AND coalesce(a.data_actual_end_date, DATE '9999-12-31')) THEN 'not_valid' END,
    CASE WHEN EXISTS (SELECT 1 FROM md_account_d a WHERE a.account_rk = s.account_rk
              AND s.on_date BETWEEN a.data_actual_date AND coalesce(a.data_actual_end_date, DATE '9999-12-31')
              AND a.currency_rk IS DISTINCT FROM s.currency_rk) THEN 'currency_mismatch' END
  ], lambda x: x IS NOT NULL) AS reasons
  FROM ft_balance_f s
)
SELECT * FROM r WHERE len(reasons) > 0
"""


def malformed_account_numbers(spark: SparkSession, root: str) -> DataFrame:
    """Account versions whose number is missing, not twenty ASCII digits, or names an
    unlisted ledger account; the first issue that applies."""
    ledger = Ledger(spark, root)
    codes = broadcast_if_small(ledger.ledger_accounts.select(F.col("ledger_account").alias("_code")).distinct(), DIRECTORY_ROWS)
    a = ledger.accounts
    n = F.col("account_number")
    joined = a.join(codes, F.substring(n, 1, 5) == F.col("_code"), "left")
    twenty = (F.length(n) == 20) & (F.length(F.regexp_replace(n, "[0-9]", "")) == 0)
    issue = F.when(n.isNull(), "null").when(~twenty, "not_20_digits").when(F.col("_code").isNull(), "unknown_ledger")
    return joined.select("account_rk", "data_actual_date", "account_number", issue.alias("issue")).where(F.col("issue").isNotNull())


MALFORMED_ACCOUNT_NUMBERS_SQL = """
SELECT account_rk, data_actual_date, account_number,
  CASE WHEN account_number IS NULL THEN 'null'
       WHEN NOT regexp_full_match(account_number, '[0-9]{20}') THEN 'not_20_digits'
       WHEN substr(account_number, 1, 5) NOT IN (SELECT ledger_account FROM md_ledger_account_s) THEN 'unknown_ledger' END AS issue
FROM md_account_d
WHERE account_number IS NULL OR NOT regexp_full_match(account_number, '[0-9]{20}')
   OR substr(account_number, 1, 5) NOT IN (SELECT ledger_account FROM md_ledger_account_s)
"""


def char_type_anomalies(spark: SparkSession, root: str, start=PERIOD_START, end=PERIOD_END) -> DataFrame:
    """Versions whose type is neither asset nor liability, and the balance days they blank."""
    start, end = as_date(start), as_date(end)
    a = Ledger(spark, root).accounts
    odd = ~F.coalesce((F.col("char_type") == ASSET) | (F.col("char_type") == LIABILITY), F.lit(False))
    first = F.greatest(F.col("data_actual_date"), F.lit(start))
    last = F.least(F.col("data_actual_end_date"), F.lit(end))
    days = F.when(F.col("data_actual_end_date").isNull(), 0).otherwise(F.greatest(F.datediff(last, first) + 1, F.lit(0)))
    return a.where(odd).select("account_rk", "data_actual_date", "char_type", days.cast("int").alias("null_days"))


CHAR_TYPE_ANOMALIES_SQL = """
SELECT account_rk, data_actual_date, char_type,
  CAST(CASE WHEN data_actual_end_date IS NULL THEN 0
       ELSE greatest(least(data_actual_end_date, DATE '2018-03-31') - greatest(data_actual_date, DATE '2018-01-01') + 1, 0) END AS INTEGER) AS null_days
FROM md_account_d
WHERE char_type IS NULL OR char_type NOT IN ('А', 'П')
"""


def mart_key_check(spark: SparkSession, root: str, start=PERIOD_START, end=PERIOD_END) -> DataFrame:
    """Keys that would make a period load of either mart fail."""
    ledger = Ledger(spark, root)
    keys = ["on_date", "account_rk"]
    turnover = key_violations(account_turnover(ledger.postings, ledger.accounts, ledger.rates, start, end), keys)
    # Only overlapping versions (or a NULL account) can repeat or blank a spine key, so only
    # those are expanded to days instead of grouping the whole account-day spine.
    closed = ledger.accounts.where(F.col("data_actual_end_date").isNotNull())
    suspects = overlapping_versions(closed).drop("_id").unionByName(closed.where(F.col("account_rk").isNull()))
    balance = key_violations(account_days(suspects, start, end), keys)
    return turnover.select(F.lit(TURNOVER_MART).alias("mart"), *keys, "n_rows").unionByName(
        balance.select(F.lit(BALANCE_MART).alias("mart"), *keys, "n_rows")
    )


def ledger_type_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Versions whose type disagrees with their ledger account's characteristic."""
    ledger = Ledger(spark, root)
    chart = broadcast_if_small(
        ledger.ledger_accounts.select(F.col("ledger_account"), F.col("characteristic")), DIRECTORY_ROWS
    )
    a = ledger.accounts.withColumn("_code", F.substring(_strip(F.col("account_number")), 1, 5))
    joined = a.join(chart, a["_code"] == chart["ledger_account"], "inner")
    return joined.where(~F.col("char_type").eqNullSafe(F.col("characteristic"))).select(
        "account_rk", "data_actual_date", "ledger_account", "char_type", "characteristic"
    )


LEDGER_TYPE_MISMATCH_SQL = """
SELECT a.account_rk, a.data_actual_date, l.ledger_account, a.char_type, l.characteristic
FROM md_account_d a JOIN md_ledger_account_s l
  ON substr(regexp_replace(a.account_number, '^\\s+|\\s+$', '', 'g'), 1, 5) = l.ledger_account
WHERE a.char_type IS DISTINCT FROM l.characteristic
"""


def unseeded_accounts(spark: SparkSession, root: str, seed=SEED_DATE) -> DataFrame:
    """Accounts the balance rule carries on the seed date that the snapshot does not cover."""
    seed = as_date(seed)
    ledger = Ledger(spark, root)
    versions = ledger.accounts.where(valid_closed(F.lit(seed), F.col("data_actual_date"), F.col("data_actual_end_date")))
    snap = ledger.snapshot.groupBy("account_rk").agg(
        F.max(F.col("on_date") == F.lit(seed)).alias("_on_seed"), F.max(F.col("on_date") != F.lit(seed)).alias("_other")
    )
    joined = versions.join(snap, "account_rk", "left")
    return joined.where(~F.coalesce(F.col("_on_seed"), F.lit(False))).select(
        "account_rk", "data_actual_date", "char_type", "currency_rk", F.coalesce("_other", F.lit(False)).alias("has_other_date")
    )


UNSEEDED_ACCOUNTS_SQL = """
SELECT a.account_rk, a.data_actual_date, a.char_type, a.currency_rk,
  EXISTS (SELECT 1 FROM ft_balance_f b WHERE b.account_rk = a.account_rk AND b.on_date <> DATE '2017-12-31') AS has_other_date
FROM md_account_d a
WHERE DATE '2017-12-31' BETWEEN a.data_actual_date AND a.data_actual_end_date
  AND NOT EXISTS (SELECT 1 FROM ft_balance_f b WHERE b.account_rk = a.account_rk AND b.on_date = DATE '2017-12-31')
"""


ORPHAN_TURNOVER_SQL = """
WITH t AS ({turnover})
SELECT on_date, account_rk, credit_amount, debet_amount, credit_amount_rub, debet_amount_rub,
  CASE WHEN NOT EXISTS (SELECT 1 FROM md_account_d a WHERE a.account_rk = t.account_rk) THEN 'no_version'
       WHEN EXISTS (SELECT 1 FROM md_account_d a WHERE a.account_rk = t.account_rk
                    AND a.data_actual_end_date IS NULL AND a.data_actual_date <= t.on_date) THEN 'open_end'
       ELSE 'not_valid' END AS reason
FROM t
WHERE NOT EXISTS (SELECT 1 FROM md_account_d a WHERE a.account_rk = t.account_rk
                  AND t.on_date BETWEEN a.data_actual_date AND a.data_actual_end_date)
""".format(turnover=PERIOD_TURNOVER_SQL)

MART_KEY_CHECK_SQL = """
WITH t AS ({turnover}),
s AS (
  SELECT CAST(d AS DATE) AS on_date, a.account_rk
  FROM md_account_d a, range(DATE '2018-01-01', DATE '2018-04-01', INTERVAL 1 DAY) r(d)
  WHERE a.data_actual_end_date IS NOT NULL AND CAST(d AS DATE) BETWEEN a.data_actual_date AND a.data_actual_end_date
)
SELECT 'dm_account_turnover_f' AS mart, on_date, account_rk, count(*) AS n_rows FROM t GROUP BY ALL
  HAVING count(*) > 1 OR on_date IS NULL OR account_rk IS NULL
UNION ALL
SELECT 'dm_account_balance_f', on_date, account_rk, count(*) FROM s GROUP BY ALL
  HAVING count(*) > 1 OR on_date IS NULL OR account_rk IS NULL
""".format(turnover=PERIOD_TURNOVER_SQL)
