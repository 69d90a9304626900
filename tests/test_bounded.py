"""Broadcast hints follow the size a table has now."""

from saldo.operators.bounded import broadcast_if_small


def test_a_grown_table_is_no_longer_broadcast(spark, tmp_root):
    path = f"{tmp_root}/table"

    def hinted():
        return "broadcast" in broadcast_if_small(spark.read.parquet(path), 100)._jdf.queryExecution().logical().toString().lower()

    spark.range(10).write.parquet(path)
    assert hinted()
    spark.range(5000).write.mode("append").parquet(path)
    assert not hinted()
