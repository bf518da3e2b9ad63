"""Reach over any span of days, from one small stored summary per day, campaign and channel."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from campaignlens.plans.marts import dated_events

#: 2 ** 13 registers: a standard error of 1.2 %, and exact counts for small groups.
SKETCH_BITS = 13
LEVELS = {"campaign_channel": ("campaign_id", "channel"), "campaign": ("campaign_id",), "channel": ("channel",), "all": ()}


def reach_summaries(events: DataFrame, as_of: dt.datetime) -> DataFrame:
    """A mergeable sketch of the customers sent to, per (``day``, ``campaign_id``, ``channel``)."""
    return (dated_events(events, as_of).filter(F.col("event_type") == "sent")
            .groupBy(F.to_date("event_date").alias("day"), "campaign_id", "channel")
            .agg(F.hll_sketch_agg("customer_id", F.lit(SKETCH_BITS)).alias("customers")))


def rolling_reach(summaries: DataFrame, last_day: dt.date, days: int = 28) -> DataFrame:
    """Estimated distinct customers over the ``days`` up to each date, by campaign and channel,
    by either and in total, from stored summaries alone.

    Every date with a send in its span has a row. A sketch moves once for each level;
    only dates are repeated for the spans that they belong to.
    """
    keys = ["level", "campaign_id", "channel"]
    level = lambda name, by: F.struct(F.lit(name).alias("level"), *[
        (F.col(c) if c in by else F.lit(None).cast("string")).alias(c) for c in keys[1:]])
    daily = (summaries.select("day", "customers", F.explode(F.array(*[level(*x) for x in LEVELS.items()])).alias("group"))
             .groupBy("day", "group.level", "group.campaign_id", "group.channel")
             .agg(F.hll_union_agg("customers").alias("customers")))
    ends = F.sequence("day", F.least(F.date_add("day", days - 1), F.lit(last_day)))
    dates = (daily.select(*keys, "day", "customers", F.explode(ends).alias("end_day"))
             .groupBy(*keys, "end_day").agg(F.first(F.when(F.col("day") == F.col("end_day"), F.col("customers")),
                                                    ignorenulls=True).alias("customers")))
    span = Window.partitionBy(*keys).orderBy(F.unix_date("end_day")).rangeBetween(1 - days, 0)
    return dates.select("end_day", *keys, F.hll_sketch_estimate(F.hll_union_agg("customers").over(span))
                        .cast("double").alias("est_customers"))
