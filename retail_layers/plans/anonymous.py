"""Customer figures that may be shared: no ids, and nobody in a group of few."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_layers.plans.single_view import customer_single_view
from retail_layers.sources.tables import store_once

#: Attributes shown; each level hides one more, from the last.
SHOWN = ("sex", "birth_decade", "state", "city")
FIGURES = ("n_customers", "n_email", "n_receipts")


def released_groups(view: DataFrame, least: int = 20) -> DataFrame:
    """Counts by group of customers (``single_view`` rows), each of at least ``least`` customers.

    Groups too small at one level lose their last attribute and merge at the next; customers still
    in too small a group without any attribute are withheld. As groups only ever merge, every
    level sums up what the one before left over, and customers are counted once.
    """
    decade = (F.floor(F.year("birth_date") / 10) * 10).cast("int")
    left = store_once(view.withColumn("birth_decade", decade).groupBy(*SHOWN).agg(
        F.count(F.lit(1)).alias("n_customers"), F.count_if("consent_email").alias("n_email"),
        F.sum("n_receipts").alias("n_receipts")), "customer_groups")
    types = dict(left.dtypes)
    released = []
    for level in range(1, len(SHOWN) + 2):
        shown = SHOWN[:len(SHOWN) + 1 - level]
        groups = left.groupBy(*shown).agg(*[F.sum(name).alias(name) for name in FIGURES])
        hidden = {name: F.lit(None).cast(types[name]) for name in SHOWN if name not in shown}
        released.append(groups.filter(F.col("n_customers") >= least).withColumns({"level": F.lit(level), **hidden})
                        .select("level", *SHOWN, *FIGURES))
        left = groups.filter(F.col("n_customers") < least)
    return reduce(DataFrame.unionByName, released)


def k_anonymous_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer counts by shared attributes, no group smaller than 20 customers."""
    return released_groups(customer_single_view(spark, source_dir))
