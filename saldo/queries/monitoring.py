"""Cheap monitoring views: approximate counts and quantiles, audit samples, and anomaly
flags on account turnover."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from saldo.functions.calendar import month_start
from saldo.functions.types import SKETCH_MART
from saldo.operators.activity import active_accounts, daily_account_sketches
from saldo.operators.bounded import broadcast_if_small
from saldo.operators.turnover import account_turnover, posting_legs, postings_between
from saldo.plans.loads import load_turnover
from saldo.queries.loads import fresh_warehouse
from saldo.queries.period import MONTHS, PERIOD_END, PERIOD_START
from saldo.sources.tables import Ledger
from saldo.sources.workspace import stage

# percentile_approx accuracy: rank error at most n / ACCURACY.
QUANTILE_ACCURACY = 10_000


def approx_active_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct accounts moved per business date, from daily HLL sketches."""
    sketches = daily_account_sketches(posting_legs(Ledger(spark, root).postings))
    return sketches.select("on_date", F.hll_sketch_estimate("sketch").cast("bigint").alias("approx_accounts"))


def approx_monthly_active_accounts(spark: SparkSession, root: str, start=PERIOD_START, end=PERIOD_END) -> DataFrame:
    """Approximate distinct accounts moved per calendar month, by merging the daily sketches
    of the month (an account active on many days counts once)."""
    sketches = daily_account_sketches(posting_legs(postings_between(Ledger(spark, root).postings, start, end)))
    merged = sketches.groupBy(month_start(F.col("on_date")).alias("month_start")).agg(
        F.hll_union_agg("sketch").alias("sketch")
    )
    return merged.select("month_start", F.hll_sketch_estimate("sketch").cast("bigint").alias("approx_accounts"))


def stored_account_sketches(spark: SparkSession, root: str, months=MONTHS) -> DataFrame:
    """Active accounts per date and over 30 dates, from the sketches that the turnover loads
    keep beside the marts. Turnover is loaded month by month; the counts read no postings."""
    wh, ledger = fresh_warehouse(spark, "account-sketches"), Ledger(spark, root)
    for start, end in months:
        load_turnover(wh, ledger, start, end)
    first, last = months[0][0], months[-1][1]
    return active_accounts(wh.marts.read(SKETCH_MART, first, last), last)


def approx_amount_quantiles(spark: SparkSession, root: str, start=PERIOD_START, end=PERIOD_END) -> DataFrame:
    """Approximate median, 90th and 99th percentile of debited amounts per day."""
    p = postings_between(Ledger(spark, root).postings, start, end).where(F.col("debet_amount").isNotNull())
    q = F.percentile_approx("debet_amount", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    per = p.groupBy(F.col("oper_date").alias("on_date")).agg(q.alias("q"))
    return per.select(
        "on_date", *[F.col("q")[i].cast("double").alias(n) for i, n in enumerate(["p50", "p90", "p99"])]
    )


def sampled_posting_audit(
    spark: SparkSession, root: str, seed: int = 42, fraction: float = 0.01, start=PERIOD_START, end=PERIOD_END
) -> DataFrame:
    """An independent draw of each posting of the period, reproducible for a seed and the
    same input files: it depends on the row's place in its file, not on how files are split
    among tasks. Repeated rows are separate draws."""
    postings = Ledger(spark, root).postings
    place = F.xxhash64(F.lit(seed), F.col("_metadata.file_name"), F.col("_metadata.row_index"))
    drawn = postings.select("*", (F.pmod(place, F.lit(1 << 40)) < int(fraction * (1 << 40))).alias("_drawn"))
    return postings_between(drawn.where("_drawn").drop("_drawn"), start, end)


# Flag a day when its robust z-score in log volume exceeds this (Iglewicz and Hoaglin).
Z_LIMIT = 3.5
# From this many active days on, an account's own spread is trusted.
OWN_DAYS = 10
# From this many active days on, its own level is; with fewer, that of its peers is used.
LEVEL_DAYS = 3
# A weekday or weekend level is used once the account has this many days of that kind.
MIN_KIND_DAYS = 6
# Floor on the MAD, in log units, so near-constant accounts are not flagged for noise.
MAD_FLOOR = 0.05


def _median(x):
    return F.percentile_approx(x, 0.5, QUANTILE_ACCURACY)


def anomaly_flags(turnover: DataFrame, z_limit: float = Z_LIMIT, peers: str | None = None) -> DataFrame:
    """Account-days whose rouble volume deviates strongly from the account's usual level.

    The pattern of an account is the median of log(1 + volume) over its active days,
    separately for weekdays and weekends when it has enough days of that kind (business is
    quieter at weekends), and the median absolute deviation (MAD) around that level. Both
    are robust to the outliers being looked for. A day is flagged when
    |0.6745 (x - level) / MAD| > z_limit.

    Every account-day is judged. `pattern` says by what: `own` history; `own level` with the
    spread that is usual among its peers, where the history is short; or the level and
    spread of the `peers` themselves, where there is next to none. Peers are the accounts
    with the same value in the column `peers`, or all accounts without such a column.
    """
    volume = F.abs("credit_amount_rub") + F.abs("debet_amount_rub")
    acct, kind = Window.partitionBy("account_rk"), Window.partitionBy("account_rk", "_weekend")
    rows = turnover.select(
        "on_date", "account_rk", volume.alias("volume_rub"), F.log1p(volume.cast("double")).alias("_x"),
        F.dayofweek("on_date").isin(1, 7).alias("_weekend"), (F.col(peers).cast("string") if peers else F.lit("all")).alias("_peers"),
    )
    rows = rows.select(
        "*",
        F.count(F.lit(1)).over(acct).alias("active_days"),
        F.count(F.lit(1)).over(kind).alias("_kind_days"),
        _median("_x").over(acct).alias("_med_all"),
        _median("_x").over(kind).alias("_med_kind"),
    )
    by_kind = (F.col("_kind_days") >= MIN_KIND_DAYS) & (F.col("active_days") >= OWN_DAYS)
    rows = rows.withColumn("_med", F.when(by_kind, F.col("_med_kind")).otherwise(F.col("_med_all")))
    rows = rows.withColumn("_dev", F.abs(F.col("_x") - F.col("_med")))
    mad = F.when(by_kind, _median("_dev").over(kind)).otherwise(_median("_dev").over(acct))
    rows = stage(rows.withColumn("_mad", mad).withColumn("_peers", F.coalesce("_peers", F.lit("none"))))

    # One row for each group of peers: medians combine before the shuffle, so a large group
    # costs one task no more than a small one.
    settled = F.col("active_days") >= LEVEL_DAYS
    usual = rows.groupBy("_peers").agg(_median("_x").alias("_peer_med"), _median(F.when(settled, F.col("_dev"))).alias("_peer_dev"))
    usual = broadcast_if_small(stage(usual))
    apart = rows.join(usual, "_peers").groupBy("_peers").agg(_median(F.abs(F.col("_x") - F.col("_peer_med"))).alias("_peer_mad"))
    rows = rows.join(usual, "_peers").join(broadcast_if_small(stage(apart)), "_peers")

    own = F.col("active_days") >= OWN_DAYS
    level = F.when(settled, F.col("_med")).otherwise(F.col("_peer_med"))
    spread = F.when(own, F.col("_mad")).when(settled, F.greatest("_mad", "_peer_dev")).otherwise(F.col("_peer_mad"))
    z = F.lit(0.6745) * (F.col("_x") - level) / F.greatest(spread, F.lit(MAD_FLOOR))
    scored = rows.withColumn("robust_z", z).where(F.abs("robust_z") > z_limit)
    return scored.select(
        "on_date",
        "account_rk",
        "volume_rub",
        F.expm1(level).alias("usual_volume_rub"),
        "robust_z",
        F.when(F.col("robust_z") > 0, "high").otherwise("low").alias("direction"),
        "active_days",
        F.when(own, "own").when(settled, "own level").otherwise("peers").alias("pattern"),
    )


def turnover_anomaly_flags(spark: SparkSession, root: str, start=PERIOD_START, end=PERIOD_END) -> DataFrame:
    """Account-days of the period whose turnover deviates strongly from the account's
    pattern; accounts of one currency are peers."""
    ledger = Ledger(spark, root)
    turnover = account_turnover(ledger.postings, ledger.accounts, ledger.rates, start, end, keep_currency=True)
    return anomaly_flags(turnover, peers="currency_rk")
