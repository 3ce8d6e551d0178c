"""Connected components of a table of links, without gathering the links anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanlens.storage import stage


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable id for every id of `links` (a, b): columns id, component_id.

    Each round links all neighbours of an id to the smallest of them, first the larger ones,
    then the smaller ones, so that components shrink to stars in a number of rounds that
    grows with the logarithm of their size. Null ids and links of an id with itself are left
    out, and an id without other links is not returned.
    """
    links = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links, before = stage(links, "links"), None
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
        wide = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        wide = stage(wide, "links")
        least = wide.groupBy("a").agg(F.min("b").alias("low"))
        tight = wide.join(least, "a")
        tight = tight.select("a", F.col("low").alias("b")).union(tight.select(F.col("b").alias("a"), F.col("low")))
        links = stage(tight.where("a != b").distinct(), "links")
        after = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if after == before:
            return links.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("component_id"))
        before = after
