"""How customers react to contacts: message pressure, last contact before a purchase, and
whether a campaign reached holders of the product it advertises.

Looking back over a fixed span of time is done without pairing rows: a customer's time
line is cut into stretches as long as the span, a contact is copied to the stretch after
its own, and each stretch is read once in time order. Rows of the same second are
combined first, so even a customer with a third of all rows fills no stretch with more
rows than it has seconds.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from campaignlens.functions.arithmetic import percentage, wall_seconds
from campaignlens.plans.marts import dated_events
from campaignlens.plans.reports import purchases
from campaignlens.settings import INTERACTION_TYPES

DAY_SECONDS = 86_400


def _stretch(at: Column, span: int) -> Column:
    return at - F.pmod(at, F.lit(span))


def contact_pressure(events: DataFrame, as_of: dt.datetime, days: int = 21) -> DataFrame:
    """Sends grouped by how many messages of any campaign the customer got in the ``days``
    before: sends, customers, and sends answered within ``days``.

    A send is answered when the customer opens or clicks something of the same campaign.
    Other sends of the same second do not count as earlier ones.
    """
    span = days * DAY_SECONDS
    moments = (dated_events(events, as_of)
               .groupBy("customer_id", "campaign_id", wall_seconds(F.col("event_date")).alias("at"))
               .agg(F.count_if(F.col("event_type") == "sent").alias("sends"),
                    F.bool_or(F.col("event_type").isin(list(INTERACTION_TYPES))).alias("reacted")))
    at, sends = F.col("at"), F.col("sends")
    own = _stretch(at, span)
    reaction = F.when(F.col("reacted"), at)

    def entry(stretch: Column, when: Column, new: Column, change: Column, reacted_at: Column) -> Column:
        return F.struct(stretch.alias("stretch"), when.alias("at"), new.alias("sends"), change.alias("change"),
                        reacted_at.alias("reacted_at"))

    none, no_reaction = F.lit(0).cast("bigint"), F.lit(None).cast("bigint")
    # ``change`` is how many more sends are recent after this second: each send adds
    # itself and is taken away when ``days`` have passed.
    line = moments.select("customer_id", "campaign_id", F.inline(F.array(
        entry(own, at, sends, sends, reaction),
        entry(own + span, at, none, sends, no_reaction),
        entry(own + span, at + span, none, -sends, no_reaction),
        entry(own - span, at, none, none, reaction)))).filter("change != 0 OR reacted_at IS NOT NULL")
    before = (Window.partitionBy("customer_id", "stretch").orderBy("at")
              .rangeBetween(Window.unboundedPreceding, -1))
    onward = Window.partitionBy("customer_id", "stretch", "campaign_id").orderBy(F.col("at").desc())
    rated = (line.withColumn("prior_sends", F.coalesce(F.sum("change").over(before), none))
             .withColumn("answered_at", F.min("reacted_at").over(onward)).filter("sends > 0"))
    answered = F.when(F.col("answered_at") <= at + span, sends).otherwise(0)
    grouped = rated.groupBy("prior_sends").agg(
        F.sum("sends").alias("sends"), F.count_distinct("customer_id").alias("customers"),
        F.sum(answered).cast("bigint").alias("reactions"))
    return grouped.withColumn("reaction_rate", percentage(F.col("reactions"), F.col("sends")))


def last_touch_attribution(txns: DataFrame, events: DataFrame, as_of: dt.datetime, days: int = 21) -> DataFrame:
    """Each purchase with the customer's last campaign contact in the ``days`` before it.

    Contacts of the same second go by the smallest event id. Purchases without a contact
    are left out; whether the campaign's own period holds the purchase does not matter.
    """
    span = days * DAY_SECONDS
    at = F.col("at")
    contacts = (dated_events(events, as_of).groupBy("customer_id", wall_seconds(F.col("event_date")).alias("at"))
                .agg(F.min(F.struct("event_id", "campaign_id", "event_type", "channel")).alias("contact")))
    touches = contacts.select("customer_id", "at", F.struct(at.alias("at"), "contact.*").alias("touch"),
                              F.explode(F.array(_stretch(at, span), _stretch(at, span) + span)).alias("stretch"))
    bought = purchases(txns).select("transaction_id", "customer_id", "amount",
                                    wall_seconds(F.col("transaction_date")).alias("at"))
    moments = bought.select("customer_id", "at").distinct().withColumn("stretch", _stretch(at, span))
    so_far = Window.partitionBy("customer_id", "stretch").orderBy("at")
    last = (touches.unionByName(moments.withColumn("bought", F.lit(True)), allowMissingColumns=True)
            .withColumn("touch", F.last("touch", ignorenulls=True).over(so_far))
            .filter(F.col("bought") & (F.col("touch.at") >= at - span))
            .select("customer_id", "at", "touch"))
    return bought.join(last, ["customer_id", "at"]).select(
        "transaction_id", "customer_id", "amount", "touch.event_id", "touch.campaign_id", "touch.event_type",
        "touch.channel", ((at - F.col("touch.at")) / 3_600.0).cast("double").alias("hours_since_contact"))


def campaign_target_fit(corrected: DataFrame, events: DataFrame, cards: DataFrame, campaigns: DataFrame,
                        as_of: dt.datetime) -> DataFrame:
    """Per campaign: reached customers who held an active card of its target product when
    first contacted, the other reached customers, and how many of each converted.

    A card type fits the product of the same name followed by ``_card``. The card's
    current status stands for its unknown past ones.
    """
    first_send = (dated_events(events, as_of).filter(F.col("event_type") == "sent")
                  .groupBy("campaign_id", "customer_id").agg(F.min("event_date").alias("first_sent_at")))
    held = (cards.filter((F.col("status") == "active") & F.col("created_at").isNotNull())
            .groupBy("customer_id", F.concat("card_type", F.lit("_card")).alias("target_product"))
            .agg(F.min("created_at").alias("held_since")))
    fits = (first_send.join(campaigns.select("campaign_id", "target_product").distinct(), "campaign_id")
            .join(held, ["customer_id", "target_product"]).filter(F.col("held_since") <= F.col("first_sent_at"))
            .select("campaign_id", "customer_id").distinct().withColumn("fits", F.lit(True)))
    fitting, converted = F.col("fits").isNotNull(), F.col("is_converted") == 1
    counts = (corrected.join(fits, ["campaign_id", "customer_id"], "left").groupBy("campaign_id")
              .agg(F.count_if(fitting).alias("fitting"), F.count_if(fitting & converted).alias("fitting_converted"),
                   F.count_if(~fitting).alias("other"), F.count_if(~fitting & converted).alias("other_converted")))
    return campaigns.select("campaign_id").distinct().join(counts, "campaign_id", "left").fillna(0)
