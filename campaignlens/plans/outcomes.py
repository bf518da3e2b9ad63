"""What follows a campaign or a new card: repeat purchases, spend growth and card activation."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from campaignlens.functions.arithmetic import wall_seconds
from campaignlens.functions.parsing import timestamp_literal
from campaignlens.operators.aggregates import conditional_sum
from campaignlens.operators.joins import day_join, period_join
from campaignlens.plans.reports import purchases


def campaign_repeat_purchase(corrected: DataFrame, txns: DataFrame, campaigns: DataFrame, as_of: dt.datetime,
                             days: int = 60) -> DataFrame:
    """Per campaign: converted customers, those who buy again in the ``days`` after its end,
    their share, and whether all of those days lie before ``as_of``.

    A repeated campaign id ends at its latest end date.
    """
    ends = campaigns.groupBy("campaign_id").agg(F.max("end_date").alias("end_date"))
    after = ends.select("campaign_id", F.date_add("end_date", 1).alias("first_day"),
                        F.date_add("end_date", days).alias("last_day"))
    again = (period_join(purchases(txns).select("customer_id", "transaction_date"), "transaction_date", after,
                         ["campaign_id"], "first_day", "last_day")
             .select("campaign_id", "customer_id").distinct().withColumn("again", F.lit(1)))
    counts = (corrected.filter(F.col("is_converted") == 1).select("campaign_id", "customer_id")
              .join(again, ["campaign_id", "customer_id"], "left").groupBy("campaign_id")
              .agg(F.count(F.lit(1)).alias("converted"), F.count("again").alias("repeat_buyers")))
    complete = F.date_add("end_date", days + 1).cast("timestamp_ntz") <= timestamp_literal(as_of)
    return (ends.join(counts, "campaign_id", "left").fillna(0, ["converted", "repeat_buyers"])
            .select("campaign_id", "converted", "repeat_buyers",
                    F.try_divide(F.col("repeat_buyers").cast("double"), F.col("converted").cast("double"))
                    .alias("repeat_share"), complete.alias("window_complete")))


def merchant_campaign_uplift(corrected: DataFrame, txns: DataFrame, campaigns: DataFrame, as_of: dt.datetime,
                             days: int = 21) -> DataFrame:
    """Per campaign and merchant category: reached customers' purchases on the ``days``
    before and the days of the campaign, and the growth of their daily spend.

    A day both before one and inside another period of a repeated campaign id belongs to
    the campaign. Days from the run date on are not over yet and left out.
    """
    def dates(first, last, during: bool) -> DataFrame:
        return campaigns.select("campaign_id", F.explode(F.sequence(first, last)).alias("_day"),
                                F.lit(during).alias("during"))

    start = F.col("start_date")
    calendar = (dates(F.date_sub(start, days), F.date_sub(start, 1), False)
                .unionByName(dates(start, F.col("end_date"), True))
                .filter(F.col("_day") < F.lit(as_of.date()))
                .groupBy("campaign_id", "_day").agg(F.max("during").alias("during")))
    lengths = calendar.groupBy("campaign_id").agg(F.count_if("during").alias("during_days"),
                                                  F.count_if(~F.col("during")).alias("pre_days"))
    bought = purchases(txns).select("customer_id", "transaction_date", "amount", "merchant_category")
    during = F.col("during")

    def amount(side) -> F.Column:
        return conditional_sum(F.col("amount"), side).cast("decimal(38,3)")

    spend = (day_join(bought, "transaction_date", calendar.withColumn("_full_day", F.lit(True)))
             .join(corrected.select("campaign_id", "customer_id"), ["campaign_id", "customer_id"], "left_semi")
             .groupBy("campaign_id", "merchant_category")
             .agg(F.count_if(~during).alias("pre_transactions"), amount(~during).alias("pre_amount"),
                  F.count_if(during).alias("during_transactions"), amount(during).alias("during_amount")))
    daily_before = F.try_divide(F.col("pre_amount").cast("double"), F.col("pre_days").cast("double"))
    daily_during = F.try_divide(F.col("during_amount").cast("double"), F.col("during_days").cast("double"))
    return spend.join(lengths, "campaign_id").select(
        *spend.columns, (F.try_divide(daily_during, daily_before) - 1).alias("growth"))


def card_activation_lag(cards: DataFrame, txns: DataFrame) -> DataFrame:
    """Per card type and month of creation: cards, cards used since, and the mean and exact
    median number of days from creation to first use.

    ``fully_observed`` is false for months before the first transaction on record: such
    cards may have been used earlier. Lags are counted per second first, so the median
    needs no list of a group's cards.
    """
    used = txns.select("card_id", "transaction_date").distinct()
    created = cards.filter(F.col("created_at").isNotNull()).select("card_id", "card_type", "created_at")
    lag = wall_seconds(F.col("transaction_date")) - wall_seconds(F.col("created_at"))
    lags = (created.join(used, "card_id", "left").groupBy("card_id", "card_type", "created_at")
            .agg(F.min(F.when(lag >= 0, lag)).alias("lag")))
    group = ["card_type", "created_month"]
    counted = (lags.groupBy("card_type", F.trunc("created_at", "month").alias("created_month"), "lag")
               .agg(F.count(F.lit(1)).alias("n")))
    up_to = Window.partitionBy(*group).orderBy(F.col("lag").asc_nulls_last())
    ranked = (counted.withColumn("last_rank", F.sum("n").over(up_to))
              .withColumn("used", F.sum(F.when(F.col("lag").isNotNull(), F.col("n")))
                          .over(Window.partitionBy(*group))))

    def lag_at(rank) -> F.Column:
        here = (F.col("last_rank") - F.col("n") < rank) & (rank <= F.col("last_rank"))
        return F.max(F.when(here, F.col("lag")))

    lower, upper = F.floor((F.col("used") + 1) / 2), F.floor(F.col("used") / 2) + 1
    first_month = txns.select(F.trunc(F.min("transaction_date"), "month")).scalar()
    activated = conditional_sum(F.col("n"), F.col("lag").isNotNull())
    return (ranked.groupBy(*group)
            .agg(F.sum("n").alias("cards"), activated.alias("activated"),
                 F.sum(F.col("lag") * F.col("n")).alias("total"), lag_at(lower).alias("lo"), lag_at(upper).alias("hi"))
            .select(*group, "cards", "activated",
                    F.try_divide(F.col("total") / F.lit(86_400.0), F.col("activated").cast("double")).alias("avg_lag_days"),
                    ((F.col("lo") / F.lit(86_400.0) + F.col("hi") / F.lit(86_400.0)) / 2)
                    .alias("median_lag_days"),
                    F.coalesce(F.col("created_month") >= first_month, F.lit(False)).alias("fully_observed")))


def instalment_receivables(txns: DataFrame, last_month: dt.date) -> DataFrame:
    """What customers still owe on instalment purchases at the end of each month, per number of instalments.

    A purchase is repaid in equal parts in the months after its own. Purchases are summed
    by month first; only these sums are spread over the months that they are repaid in.
    """
    n, month, bought = F.col("installments"), F.col("month"), F.col("bought_month")
    made = (purchases(txns).filter(n >= 2)
            .groupBy(F.trunc("transaction_date", "month").alias("bought_month"), "installments")
            .agg(F.sum("amount").cast("decimal(38,3)").alias("amount")).filter(bought <= F.lit(last_month)))
    open_months = F.least(F.add_months(bought, F.least(n, F.lit(12_000))), F.lit(last_month))
    spread = made.withColumn("month", F.explode(F.sequence(bought, open_months, F.expr("interval 1 month"))))
    paid = F.months_between(month, bought).cast("int")
    amount, none = F.col("amount").cast("decimal(28,3)"), F.lit(0).cast("decimal(28,3)")
    # Divided after summing whole amounts, so the order of the rows plays no part.
    share = lambda total: total.cast("double") / n
    return spread.groupBy("month", "installments").agg(
        F.sum(F.when(month == bought, amount).otherwise(none)).cast("decimal(38,3)").alias("new_amount"),
        share(F.sum(F.when(month > bought, amount).otherwise(none))).alias("due_amount"),
        share(F.sum(amount * (n - paid))).alias("owed_amount"))
