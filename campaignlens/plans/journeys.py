"""What happens to a campaign's messages: journeys from send to purchase, conversion over
time, and the part each contact channel has in it.

All of them read the corrected mart's qualifying purchases per (campaign, customer).
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from campaignlens.functions.arithmetic import wall_seconds
from campaignlens.plans.marts import dated_events

DAY_SECONDS = 86_400
PAIR = ["campaign_id", "customer_id"]


def customer_journeys(events: DataFrame, qualifying: DataFrame, as_of: dt.datetime, days: int = 21) -> DataFrame:
    """Every send followed to opened, clicked and bought, in this order, within ``days`` of it.

    ``qualifying`` holds the campaigns' qualifying purchases (``campaign_id``,
    ``customer_id``, ``transaction_date``). A step is null if it didn't happen or if the
    step before it didn't. Looking ahead doesn't pair rows: events of the same second are
    combined, a customer's time line is cut into stretches as long as the limit, and each
    stretch is read once, backwards, with the next one in view.
    """
    span = days * DAY_SECONDS
    dated = dated_events(events, as_of)
    steps = dated.select(*PAIR, F.col("event_date").alias("at"), "event_type").unionAll(
        qualifying.select(*PAIR, "transaction_date", F.lit("bought")))
    moments = steps.groupBy(*PAIR, "at").agg(
        *[F.bool_or(F.col("event_type") == t).alias(t) for t in ("sent", "opened", "clicked", "bought")])
    own = wall_seconds(F.col("at")) - F.pmod(wall_seconds(F.col("at")), F.lit(span))
    line = moments.withColumn("own", own).withColumn("stretch", F.explode(F.array(F.col("own"), F.col("own") - span)))
    onward = (Window.partitionBy(*PAIR, "stretch").orderBy(F.col("at").desc())
              .rangeBetween(Window.unboundedPreceding, Window.currentRow))

    def next_(step: str, *then: str) -> F.Column:
        return F.min(F.when(F.col(step), F.struct(F.col("at").alias(f"{step}_at"), *then))).over(onward)

    ahead = (line.withColumn("buy", next_("bought"))
             .withColumn("click", next_("clicked", F.col("buy.bought_at")))
             .withColumn("open", next_("opened", F.col("click.clicked_at"), F.col("click.bought_at")))
             .filter(F.col("sent") & (F.col("own") == F.col("stretch"))))
    within = lambda step: F.when(F.col(f"open.{step}") <= F.col("at") + F.make_dt_interval(F.lit(days)),
                                 F.col(f"open.{step}")).alias(step)
    found = ahead.select(*PAIR, F.col("at").alias("event_date"), *map(within, ("opened_at", "clicked_at", "bought_at")))
    last = (F.when(F.col("bought_at").isNotNull(), "bought").when(F.col("clicked_at").isNotNull(), "clicked")
            .when(F.col("opened_at").isNotNull(), "opened").otherwise("sent"))
    return (dated.filter(F.col("event_type") == "sent").select("event_id", *PAIR, "event_date")
            .join(found, [*PAIR, "event_date"])
            .select("event_id", *PAIR, F.col("event_date").alias("sent_at"), "opened_at", "clicked_at", "bought_at",
                    last.alias("last_step")))


def conversion_over_time(events: DataFrame, qualifying: DataFrame, campaigns: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Per campaign, the share of reached customers converted within n days of their first message.

    A customer who hasn't bought stays undecided at the end of the campaign or at
    ``as_of`` and counts as at risk only until then (Kaplan-Meier estimate).
    """
    ends = campaigns.groupBy("campaign_id").agg(F.least(
        F.lit(as_of).cast("timestamp_ntz"),
        (F.max("end_date").cast("timestamp_ntz") + F.make_dt_interval(F.lit(1)))).alias("end"))
    first = (dated_events(events, as_of).filter(F.col("event_type") == "sent")
             .groupBy(*PAIR).agg(F.min("event_date").alias("sent_at")).join(ends, "campaign_id")
             .filter(F.col("sent_at") < F.col("end")))
    # Purchases of the same second are one, so a busy customer's join stays small.
    bought = qualifying.select(*PAIR, F.col("transaction_date").alias("at")).distinct()
    decided = (first.join(bought, PAIR, "left")
               .groupBy(*PAIR, "sent_at", "end").agg(F.min(F.when(F.col("at") >= F.col("sent_at"), F.col("at"))).alias("at")))
    until = wall_seconds(F.coalesce("at", "end")) - wall_seconds(F.col("sent_at"))
    by_day = (decided.groupBy("campaign_id", F.floor(until / DAY_SECONDS).cast("int").alias("day"))
              .agg(F.count("at").alias("converted"), F.count_if(F.col("at").isNull()).alias("undecided")))
    every_day = by_day.groupBy("campaign_id").agg(F.max("day").alias("last")).select(
        "campaign_id", F.explode(F.sequence(F.lit(0), "last")).alias("day"))
    so_far = Window.partitionBy("campaign_id").orderBy("day")
    onward = Window.partitionBy("campaign_id").orderBy(F.col("day").desc())
    return (every_day.join(by_day, ["campaign_id", "day"], "left").fillna(0, ["converted", "undecided"])
            .withColumn("at_risk", F.sum(F.col("converted") + F.col("undecided")).over(onward))
            .withColumn("converted_share", 1 - F.product(1 - F.col("converted") / F.col("at_risk")).over(so_far))
            .select("campaign_id", "day", "at_risk", "converted", "undecided", "converted_share"))


def _without_each_channel(moves: pd.DataFrame) -> pd.DataFrame:
    """Solve one campaign's chain of contacts, whole and without each of its channels.

    States are ``start``, ``lost``, ``converted`` and ``=`` before a channel's name; ``n``
    counts the moves from ``state`` to ``next``.
    """
    states = sorted({s for s in [*moves["state"], *moves["next"]] if s not in ("lost", "converted")})
    place = {s: i for i, s in enumerate(states)}
    chance = moves["n"] / moves.groupby("state")["n"].transform("sum")
    between, to_end = np.zeros((len(states), len(states))), np.zeros(len(states))
    for state, after, p in zip(moves["state"], moves["next"], chance):
        if after in place:
            between[place[state], place[after]] = p
        elif after == "converted":
            to_end[place[state]] = p

    def converted(leads: np.ndarray) -> float:
        return float(np.linalg.solve(np.eye(len(states)) - leads, to_end)[place["start"]])

    whole = converted(between)
    paths = moves.loc[moves["state"] == "start", "n"].sum()
    rows = []
    for state in states:
        if state != "start":
            leads = between.copy()
            leads[:, place[state]] = 0
            without = converted(leads)
            rows.append((moves["campaign_id"].iloc[0], None if state == "null" else state[1:],
                         1 - without / whole if whole else None, (whole - without) * paths))
    return pd.DataFrame(rows, columns=["campaign_id", "channel", "removal_effect", "lost_conversions"])


def channel_removal_effect(corrected: DataFrame, events: DataFrame, qualifying: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Per campaign and channel, the conversions lost if every contact through it led nowhere.

    Each reached customer's contacts, up to a first qualifying purchase, are a path from
    start to converted or lost. Moves between channels are counted over all paths, and
    the chain of the campaign's channels is solved with and without each of them.
    """
    bought = qualifying.groupBy(*PAIR).agg(F.min("transaction_date").alias("bought_at"))
    pairs = corrected.select(*PAIR, "is_converted").join(bought, PAIR, "left")
    state = F.coalesce(F.concat(F.lit("="), "channel"), F.lit("null"))
    contacts = (dated_events(events, as_of).select(*PAIR, "event_date", "event_id", state.alias("state"))
                .join(pairs, PAIR).filter("bought_at is null or event_date <= bought_at"))
    order = Window.partitionBy(*PAIR).orderBy("event_date", "event_id")
    end = F.when(F.col("is_converted") == 1, "converted").otherwise("lost")
    moves = (contacts.withColumn("before", F.lag("state").over(order)).withColumn("after", F.lead("state").over(order))
             .select("campaign_id", F.explode(F.array_compact(F.array(
                 F.when(F.col("before").isNull(), F.struct(F.lit("start").alias("state"), F.col("state").alias("next"))),
                 F.struct("state", F.coalesce("after", end).alias("next"))))).alias("move")))
    # A customer who bought before any contact goes from start to converted at once.
    at_once = pairs.join(contacts.select(*PAIR).distinct(), PAIR, "left_anti").select(
        "campaign_id", F.struct(F.lit("start").alias("state"), end.alias("next")).alias("move"))
    counted = moves.unionAll(at_once).groupBy("campaign_id", "move").agg(F.count("*").alias("n"))
    return counted.select("campaign_id", "move.state", "move.next", "n").groupBy("campaign_id").applyInPandas(
        _without_each_channel, "campaign_id string, channel string, removal_effect double, lost_conversions double")
