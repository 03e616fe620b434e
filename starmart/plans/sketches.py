"""Approximate answers from mergeable sketches.

Each sketch is built per map partition and merged after the shuffle, so a campaign
holding a third of all rows costs one small sketch per task rather than one huge
group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.plans.reports import event_kind

# log2 of the HLL sketch's bucket count: about 0.8% relative standard error, and small
# sets are kept as exact coupon lists, so counts up to a few hundred come out exact.
HLL_LG_K = 14
# Relative rank accuracy of the percentile sketch is 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 10_000
HEAVY_SHARE = 0.01


def approx_distinct_users(clean_events: DataFrame) -> DataFrame:
    """Estimated distinct users per campaign across all feeds (HLL sketch)."""
    known = clean_events.where(F.col("campaign_id").isNotNull() & F.col("user_id").isNotNull())
    return known.groupBy("campaign_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", HLL_LG_K)).cast("double").alias("users_estimate")
    )


def response_time_percentiles(fact: DataFrame) -> DataFrame:
    """Approximate median, 90th and 99th percentile of response days per type.

    Every type that occurs has its row, a missing type too.
    """
    days = F.col("user_response_time_in_days")
    responded = fact.where(days.isNotNull() & (days != -1))
    q = F.percentile_approx(days, [0.5, 0.9, 0.99], PERCENTILE_ACCURACY)
    return responded.groupBy(event_kind("event_type").alias("event_type")).agg(
        F.count(F.lit(1)).alias("responses"), q.alias("_q")
    ).select("event_type", "responses", F.col("_q")[0].alias("p50_days"),
             F.col("_q")[1].alias("p90_days"), F.col("_q")[2].alias("p99_days"))


def heavy_campaigns(sent: DataFrame, share: float = HEAVY_SHARE) -> DataFrame:
    """Campaigns with at least ``share`` of all sent rows.

    Counting rows per campaign is itself a map-side combined aggregation, so the counts
    here are exact at the cost of a sketch; the total is a scalar subquery.
    """
    total = sent.select(F.count(F.lit(1))).scalar()
    per_campaign = sent.where(F.col("campaign_id").isNotNull()).groupBy("campaign_id").agg(
        F.count(F.lit(1)).cast("double").alias("sent_estimate")
    )
    return per_campaign.where(F.col("sent_estimate") >= total * F.lit(share)).select(
        "campaign_id", "sent_estimate", (F.col("sent_estimate") / total).alias("share_estimate")
    )
