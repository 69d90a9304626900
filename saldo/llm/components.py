"""Connected components of a table of links, by rounds of joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saldo.sources.workspace import stage


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) for every id in `links` (a, b): the smallest id reachable from it.

    Each round an id takes the smallest label among its neighbours, then the label of that
    label, so long chains shorten by half. Minima are combined before the shuffle, so an id
    with very many links costs a task no more than another one.
    """
    both = stage(links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct())
    labels = both.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("near")).select("id", F.least("id", "near").alias("component"))
    while True:
        labels = stage(labels)
        near = both.join(labels, both["b"] == labels["id"]).groupBy("a").agg(F.min("component").alias("near"))
        taken = labels.join(near, labels["id"] == near["a"]).select("id", F.col("component").alias("old"), F.least("component", "near").alias("taken"))
        further = labels.select(F.col("id").alias("taken"), F.col("component").alias("further"))
        moved = stage(taken.join(further, "taken").select("id", "old", F.least("taken", "further").alias("component")))
        labels = moved.select("id", "component")
        if moved.where("component != old").isEmpty():
            return labels
