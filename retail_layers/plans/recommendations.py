"""Items that customers have not bought yet but are likely to.

An item's score for a customer is the log of its number of buyers plus, for every item the
customer has bought, the log of how much more often both have the same buyers than chance would
have it. Only associations that chance hardly explains count, among the best-known items, the
strongest few of each. An item without any scores by its buyers alone, so no item beyond the
best-known ones beats one of them: scoring each customer against these gives the exact top ten.
That takes one small matrix product for every few hundred customers, so no pair of a customer and
an item they may like is ever shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retail_layers.plans.analytics import purchases
from retail_layers.plans.returns import bought_items
from retail_layers.session import ship_package
from retail_layers.sources.tables import RECEIPT_LINES, read_source, store_once


def best_sellers(bought: DataFrame) -> DataFrame:
    """Every item with its number of buyers and its place in that order (from 1)."""
    buyers = bought.groupBy("item_id").agg(F.count(F.lit(1)).alias("n_buyers"))
    return buyers.withColumn("place", F.row_number().over(Window.orderBy(F.desc("n_buyers"), "item_id")))


def associations(customers: DataFrame, items: DataFrame, n_customers: int, known: int, strongest: int,
                 caution: float, prior: float) -> DataFrame:
    """For each of the ``known`` best-sellers, the items most often bought by the same customers.

    The number of common buyers is lowered by ``caution`` standard deviations before it is compared
    with chance, and both numbers are raised by ``prior``, so coincidences drop out and small numbers
    say little. At most ``known`` x ``strongest`` rows (place, other, weight) come back.
    """
    top = F.filter("places", lambda place: place <= known)
    pairs = (customers.select(top.alias("top")).withColumn("a", F.explode("top"))
             .select("a", F.explode(F.filter("top", lambda place: place > F.col("a"))).alias("b"))
             .groupBy("a", "b").agg(F.count(F.lit(1)).alias("n_both")))
    size = items.filter(F.col("place") <= known)
    a, b = (size.select(F.col("place").alias(x), F.col("n_buyers").alias(f"n_{x}")) for x in "ab")
    chance = F.col("n_a") * F.col("n_b") / F.lit(n_customers)
    certain = F.greatest(F.col("n_both") - caution * F.sqrt("n_both"), F.lit(0.0))
    weight = F.log((certain + prior) / (chance + prior))
    found = pairs.join(a, "a").join(b, "b").withColumn("weight", weight).filter(F.col("weight") > 0)
    both = found.select(F.col("a").alias("place"), F.col("b").alias("other"), "weight").unionByName(
        found.select(F.col("b").alias("place"), F.col("a").alias("other"), "weight"))
    order = Window.partitionBy("place").orderBy(F.desc("weight"), "other")
    return both.withColumn("_n", F.row_number().over(order)).filter(F.col("_n") <= strongest).drop("_n")


def best_places(customers: Iterator[pd.DataFrame], buyers: np.ndarray, related: np.ndarray, top: int,
                at_once: int = 500) -> Iterator[pd.DataFrame]:
    """The places of the ``top`` items for each customer, best first: customer_id, rank, place.

    ``customers`` have the places of what they bought among the best-known items, and those of the next
    items they lack (``beyond``). ``buyers`` holds the number of buyers of each best-known item, ``related``
    the columns place, other and weight of the associations.
    """
    known = len(buyers)
    weights = np.zeros((known, known))
    weights[related[:, 0].astype(int) - 1, related[:, 1].astype(int) - 1] = related[:, 2]
    for frame in customers:
        for start in range(0, len(frame), at_once):
            some = frame.iloc[start:start + at_once]
            has = np.zeros((len(some), known))
            has[np.repeat(np.arange(len(some)), some["known"].str.len()), np.concatenate([*some["known"]]) - 1] = 1
            score = np.where(has > 0, -np.inf, np.log(buyers) + has @ weights)
            order = np.argsort(-score, axis=1, kind="stable")[:, :top] + 1
            free = np.minimum(known - has.sum(axis=1).astype(int), top)
            places = [np.concatenate([row[:n], rest])[:top] for row, n, rest in zip(order, free, some["beyond"])]
            sizes = [len(row) for row in places]
            yield pd.DataFrame({"customer_id": np.repeat(some["customer_id"].to_numpy(), sizes),
                                "rank": np.concatenate([np.arange(1, n + 1) for n in sizes]),
                                "place": np.concatenate(places)})


def recommend(bought: DataFrame, top: int = 10, known: int = 1000, strongest: int = 20,
              caution: float = 3.0, prior: float = 20.0) -> DataFrame:
    """The ``top`` items for each customer among those not bought: customer_id, rank, item_id.

    ``bought`` has customer_id and item_id, each pair once. Ranks are missing only where a
    customer has bought nearly everything.
    """
    bought = store_once(bought.select("customer_id", "item_id"), "bought-pairs")
    items = store_once(best_sellers(bought), "best-sellers")
    placed = bought.join(items, "item_id").select("customer_id", "place")
    customers = store_once(placed.groupBy("customer_id").agg(F.collect_list("place").alias("places")), "customer-items")
    related = associations(customers, items, customers.count(), known, strongest, caution, prior)

    # at most ``known`` and ``known`` x ``strongest`` rows
    buyers = np.array([row.n_buyers for row in items.filter(F.col("place") <= known).orderBy("place").collect()])
    related = np.array([tuple(row) for row in related.collect()]).reshape(-1, 3)
    # who lacks ``top`` of the best-known items needs no others; of n + top more places at least ``top`` are free
    n_known = F.size(F.filter("places", lambda place: place <= known))
    more = F.array_except(F.sequence(F.lit(known + 1), F.lit(known + top) + F.size("places")), "places")
    beyond = F.when(n_known > known - top, F.slice(more, 1, top)).otherwise(F.array().cast("array<int>"))
    rows = customers.select("customer_id", F.filter("places", lambda place: place <= known).alias("known"),
                            beyond.alias("beyond"))
    ship_package(bought.sparkSession)
    ranked = store_once(rows.mapInPandas(lambda frames: best_places(frames, buyers, related, top),
                                         "customer_id string, rank int, place int"), "recommended-places")
    return ranked.join(items, "place").select("customer_id", "rank", "item_id")


def item_recommendations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ten items for every identified customer that they have not bought yet."""
    bought = bought_items(purchases(spark, source_dir), read_source(spark, source_dir, RECEIPT_LINES))
    return recommend(bought.select("customer_id", "item_id").distinct())
