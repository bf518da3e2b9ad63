"""Merchants: shops listed twice, shifts in their daily spend, and which ones to offer a customer."""

from __future__ import annotations

import datetime as dt
import unicodedata
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from campaignlens.operators.learning import numbered
from campaignlens.plans.reports import purchases
from campaignlens.sources.tables import fresh_path, materialize_table

#: Names from this length on are rare; they are compared with all names of the city that are about as long.
LONG_NAME = 100


@F.arrow_udf(StringType())
def plain_text(texts: pa.Array) -> pa.Array:
    """Column function: lower case, without accents, with single spaces and none at the ends."""
    def plain(text: str) -> str:
        parts = unicodedata.normalize("NFD", text.lower())
        return " ".join("".join(c for c in parts if not unicodedata.category(c).startswith("M")).split())
    return pa.array([None if t is None else plain(t) for t in texts.to_pylist()], pa.string())


def _pieces(length: int, edits: int) -> list[tuple[int, int]]:
    """A name of this length cut into one more piece than edits, so that one piece stays whole."""
    edges = [length * i // (edits + 1) for i in range(edits + 2)]
    return list(zip(edges, edges[1:]))


@F.arrow_udf(ArrayType(StringType()))
def keys_as_shorter(names: pa.Array) -> pa.Array:
    """Column function: a name's pieces, for every number of edits that a name at least as long may allow."""
    def keys(name: str) -> list[str]:
        n, longest = len(name), len(name)
        while longest + 1 - (longest + 1) // 10 <= n:
            longest += 1
        found = [f"{n} {edits} {i} {name[a:b]}" for edits in range(n // 10, min(longest, LONG_NAME - 1) // 10 + 1)
                 for i, (a, b) in enumerate(_pieces(n, edits))]
        return found + [f"{n}"] * (longest >= LONG_NAME)
    return pa.array([keys(name) for name in names.to_pylist()], pa.list_(pa.string()))


@F.arrow_udf(ArrayType(StringType()))
def keys_as_longer(names: pa.Array) -> pa.Array:
    """Column function: where a shorter or equally long name's pieces may stand in this one."""
    def keys(name: str) -> list[str]:
        size, edits = len(name), len(name) // 10
        if size >= LONG_NAME:
            return [f"{n}" for n in range(size - edits, size + 1)]
        found = set()
        for n in range(size - edits, size + 1):
            more = size - n
            for i, (a, b) in enumerate(_pieces(n, edits)):
                for at in range(max(0, a - (edits - more) // 2), min(size - b + a, a + (edits + more) // 2) + 1):
                    found.add(f"{n} {edits} {i} {name[at:at + b - a]}")
        return sorted(found)
    return pa.array([keys(name) for name in names.to_pylist()], pa.list_(pa.string()))


def merchant_identity_links(merchants: DataFrame) -> DataFrame:
    """Pairs of merchants of one city whose names differ by at most a tenth of the longer one.

    A name with few edits keeps one of its pieces, so only names that share a piece at
    about the same place are compared, not all names of a city.
    """
    named = (merchants.select("merchant_id", plain_text("merchant_name").alias("name"), plain_text("city").alias("city"))
             .filter("name != '' and city != ''"))
    side = lambda keys, suffix: named.select(F.explode(keys("name")).alias("key"), "city",
                                             F.struct("merchant_id", "name").alias(suffix))
    pairs = (side(keys_as_shorter, "a").join(side(keys_as_longer, "b"), ["city", "key"])
             .filter("a.merchant_id != b.merchant_id")
             .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    return (pairs.withColumn("distance", F.levenshtein("a.name", "b.name"))
            .filter(F.col("distance") * 10 <= F.greatest(F.length("a.name"), F.length("b.name")))
            .select(F.col("a.merchant_id").alias("merchant_id"), F.col("b.merchant_id").alias("other_merchant_id"),
                    "distance"))


def _shifts(last_day: dt.date, learn: int, slack: float, most: float):
    """Find the shifts in one merchant's days (``merchant_id``, ``day``, ``amount``)."""
    def run(days: pd.DataFrame) -> pd.DataFrame:
        first = days["day"].min()
        spend = np.zeros((last_day - first).days + 1)
        spend[[(d - first).days for d in days["day"]]] = days["amount"]
        logs, rows, start = np.log1p(spend), [], 0
        while start + learn < len(logs):
            usual = logs[start:start + learn]
            spread = usual.std() if np.ptp(usual) else 1.0
            up = down = 0.0
            for at in range(start + learn, len(logs)):
                z = (logs[at] - usual.mean()) / spread
                up, down = max(0.0, up + z - slack), max(0.0, down - z - slack)
                if max(up, down) > most:
                    rows.append((days["merchant_id"].iloc[0], first + dt.timedelta(days=at), "up" if up > most else "down",
                                 float(spend[start:start + learn].mean())))
                    break
            else:
                break
            start = at + 1
        return pd.DataFrame(rows, columns=["merchant_id", "shift_day", "direction", "usual_spend"])
    return run


def merchant_spend_shifts(txns: DataFrame, last_day: dt.date, learn: int = 28, slack: float = 0.5,
                          most: float = 8.0) -> DataFrame:
    """Days on which a merchant's daily purchase spend left its usual level (two-sided CUSUM).

    The level comes from the first ``learn`` days; deviations over ``slack`` standard
    deviations add up until they exceed ``most``. After a shift everything starts anew.
    Spark sums each day first, so a merchant is a row per day however busy it is.
    """
    daily = (purchases(txns).filter(F.col("transaction_date") < F.lit(last_day + dt.timedelta(days=1)))
             .groupBy("merchant_id", F.to_date("transaction_date").alias("day"))
             .agg(F.sum("amount").cast("double").alias("amount")))
    return daily.groupBy("merchant_id").applyInPandas(
        _shifts(last_day, learn, slack, most), "merchant_id string, shift_day date, direction string, usual_spend double")


def next_merchants(txns: DataFrame, merchants: DataFrame, many: int = 10, rank: int = 4, seed: int = 7) -> DataFrame:
    """The ``many`` merchants that each customer is likeliest to use next, none of them used before.

    Alternating least squares learns from who bought where. Most customers have used few
    merchants, so their lists are drawn a little longer than needed and their own merchants
    left out. Customers with more merchants get longer lists, in a few steps, as every list
    is moved once for each block of merchants. Merchants that nobody has used come
    last, and only where others run out.
    """
    known = merchants.select("merchant_id").filter("merchant_id is not null").distinct()
    used = (txns.filter(F.col("transaction_type") == "purchase").groupBy("customer_id", "merchant_id")
            .agg(F.count("*").alias("n")).join(known, "merchant_id", "left_semi"))
    used = materialize_table(used, fresh_path(txns.sparkSession, "used-merchants"))
    customers = numbered(used.groupBy("customer_id").agg(F.count("*").alias("has")), "user")
    shops = numbered(used.select("merchant_id").distinct(), "item")
    ratings = (used.join(customers, "customer_id").join(shops, "merchant_id")
               .select("user", "item", F.log1p("n").alias("rating")))
    unused = [r[0] for r in known.join(shops, "merchant_id", "left_anti").orderBy("merchant_id").limit(many).collect()]
    most = customers.agg(F.max("has")).first()[0]
    if most is None:
        return txns.sparkSession.createDataFrame([], "customer_id string, rank int, merchant_id string, score double")
    model = ALS(rank=rank, maxIter=8, regParam=0.05, alpha=5.0, implicitPrefs=True, seed=seed, userCol="user",
                itemCol="item", ratingCol="rating").fit(ratings)
    steps = sorted({min(n, most) for n in (many // 2, many, 2 * many, 5 * many, most)})
    lists = reduce(DataFrame.unionAll, [
        model.recommendForUserSubset(customers.filter((F.col("has") > low) & (F.col("has") <= high)), many + high)
        for low, high in zip([0, *steps], steps)])
    offers = (lists.select("user", F.inline("recommendations")).join(shops, "item").join(customers, "user")
              .select("customer_id", "merchant_id", F.col("rating").cast("double").alias("score"))
              .join(used, ["customer_id", "merchant_id"], "left_anti"))
    if unused:
        last = F.explode(F.array(*[F.lit(m) for m in unused])).alias("merchant_id")
        offers = offers.unionAll(customers.select("customer_id", last, F.lit(-1e9).alias("score")))
    best = Window.partitionBy("customer_id").orderBy(F.col("score").desc(), "merchant_id")
    return (offers.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= many)
            .select("customer_id", "rank", "merchant_id", "score"))
