"""Reading the ledger's source tables with their declared schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from saldo.sources.schemas import SOURCES


def source_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One source table under root, read with its declared schema."""
    return spark.read.schema(SOURCES[name]).parquet(source_path(root, name))


@dataclass(frozen=True)
class Ledger:
    """Lazy handles on the source tables under one root folder."""

    spark: SparkSession
    root: str

    def table(self, name: str) -> DataFrame:
        return read_source(self.spark, self.root, name)

    @property
    def postings(self) -> DataFrame:
        return self.table("ft_posting_f")

    @property
    def accounts(self) -> DataFrame:
        return self.table("md_account_d")

    @property
    def rates(self) -> DataFrame:
        return self.table("md_exchange_rate_d")

    @property
    def snapshot(self) -> DataFrame:
        return self.table("ft_balance_f")

    @property
    def currencies(self) -> DataFrame:
        return self.table("md_currency_d")

    @property
    def ledger_accounts(self) -> DataFrame:
        return self.table("md_ledger_account_s")

    @property
    def run_log(self) -> DataFrame:
        return self.table("load_log")
