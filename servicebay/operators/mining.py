"""Parts replaced together: frequent itemsets and association rules.

A transaction is one service event (distinct service_id) holding the set of
parts listed in any of its rows. Mining uses Spark ML's parallel FP-Growth,
which builds conditional FP-trees per item group on the executors, so no
step gathers transactions on the driver.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from servicebay.functions.text import part_names

# Minimum share of transactions containing a reported part set.
MIN_SUPPORT = 0.005
# Minimum confidence of a reported rule.
MIN_CONFIDENCE = 0.3


def part_transactions(service: DataFrame) -> DataFrame:
    """One row per service_id with parts: ``service_id, items`` (distinct part names)."""
    listed = service.filter(F.col("parts_replaced").isNotNull()).select(
        "service_id", F.explode(part_names(F.col("parts_replaced"))).alias("part")
    )
    return listed.groupBy("service_id").agg(F.array_sort(F.collect_set("part")).alias("items"))


def _model(transactions: DataFrame, min_support: float, min_confidence: float):
    return FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(transactions)


def frequent_itemsets(service: DataFrame, min_support: float = MIN_SUPPORT) -> DataFrame:
    """Part sets contained in at least ``min_support`` of the transactions."""
    tx = part_transactions(service)
    total = tx.agg(F.count(F.lit(1)).alias("_t"))
    sets = _model(tx, min_support, MIN_CONFIDENCE).freqItemsets
    # One-row total; the join adds it to every itemset.
    return sets.crossJoin(F.broadcast(total)).select(
        F.array_sort("items").alias("items"),
        F.size("items").alias("size"),
        F.col("freq").alias("support"),
        (F.col("freq") / F.col("_t")).cast("double").alias("support_fraction"),
    )


def association_rules(
    service: DataFrame, min_support: float = MIN_SUPPORT, min_confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    """Rules X -> y over the frequent part sets with confidence at least ``min_confidence``."""
    tx = part_transactions(service)
    total = tx.agg(F.count(F.lit(1)).alias("_t"))
    rules = _model(tx, min_support, min_confidence).associationRules
    return rules.crossJoin(F.broadcast(total)).select(
        F.array_sort("antecedent").alias("antecedent"),
        F.col("consequent")[0].alias("consequent"),
        F.round(F.col("support") * F.col("_t")).cast("long").alias("support"),
        F.col("confidence").cast("double").alias("confidence"),
        F.col("lift").cast("double").alias("lift"),
    )
