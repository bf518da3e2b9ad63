"""Contact and outcome reports against brute force and hand-worked rows (all made up)."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal

from campaignlens.plans.contacts import contact_pressure, last_touch_attribution
from campaignlens.plans.outcomes import card_activation_lag
from campaignlens.plans.progress import campaign_daily_progress
from tests.helpers import raw

AS_OF = dt.datetime(2026, 7, 1)
EVENTS = ("event_id string, campaign_id string, customer_id string, event_date timestamp_ntz, event_type string, "
          "channel string")
PURCHASES = "transaction_id string, customer_id string, transaction_date timestamp_ntz, amount decimal(18,3), " \
            "transaction_type string"


def _random_events(n: int) -> list[tuple]:
    rng = random.Random(4)
    start = dt.datetime(2026, 1, 1)
    # Half-day steps make equal times and gaps of exactly 21 days common; most rows are one customer's.
    return [(f"E{i:04}", rng.choice("XY"), rng.choice(["hot", "hot", "hot", "C1", "C2"]),
             start + dt.timedelta(hours=12 * rng.randrange(260)), rng.choice(["sent", "sent", "opened", "clicked"]), "sms")
            for i in range(n)]


def test_contact_pressure_matches_brute_force(spark):
    events, span = _random_events(500), dt.timedelta(days=21)
    want = defaultdict(lambda: [0, set(), 0])
    for _, campaign, customer, t, kind, _ in events:
        if kind == "sent":
            prior = sum(e[4] == "sent" and e[2] == customer and t - span <= e[3] < t for e in events)
            row = want[prior]
            row[0] += 1
            row[1].add(customer)
            row[2] += any(e[4] != "sent" and e[1:3] == (campaign, customer) and t <= e[3] <= t + span for e in events)
    got = contact_pressure(spark.createDataFrame(events, EVENTS), AS_OF).collect()
    assert {r.prior_sends: (r.sends, r.customers, r.reactions) for r in got} == \
        {k: (n, len(who), answered) for k, (n, who, answered) in want.items()}


def test_last_touch_matches_brute_force(spark):
    events, span = _random_events(60), dt.timedelta(days=21)
    bought = [(f"T{i}", who, dt.datetime(2026, 1, 1) + dt.timedelta(hours=12 * i), Decimal(5), "purchase")
              for i in range(300) for who in ("hot", "C1")]
    want = {}
    for i, (txn, who, t, *_) in enumerate(bought):
        near = [e for e in events if e[2] == who and e[3] <= t <= e[3] + span]
        if near:
            latest = max(e[3] for e in near)
            want[txn, who] = min(e[0] for e in near if e[3] == latest)
    got = last_touch_attribution(spark.createDataFrame(bought, PURCHASES), spark.createDataFrame(events, EVENTS), AS_OF)
    assert {(r.transaction_id, r.customer_id): r.event_id for r in got.collect()} == want


def test_card_activation_takes_the_middle_lags(spark):
    day = dt.datetime(2026, 3, 1)
    cards = spark.createDataFrame([(f"K{i}", None, day) for i in range(5)],
                                  "card_id string, card_type string, created_at timestamp_ntz")
    used = [("K0", 0), ("K1", 1), ("K2", 4), ("K3", 9), ("K3", 11), ("K3", -2)]
    txns = spark.createDataFrame([(k, day + dt.timedelta(days=d)) for k, d in used],
                                 "card_id string, transaction_date timestamp_ntz")
    row = card_activation_lag(cards, txns).first()
    assert tuple(row) == (None, dt.date(2026, 3, 1), 5, 4, 3.5, 2.5, True)
    assert tuple(card_activation_lag(cards, txns.limit(0)).first())[2:] == (5, 0, None, None, False)


def test_progress_follows_a_cancelled_purchase(spark):
    d = dt.datetime
    sent = dict(event_id="E", campaign_id="X", customer_id="C", event_date="2026-05-01", event_type="sent")
    buy = dict(transaction_id="T", customer_id="C", card_id="K", merchant_id="M", amount="10", installments="3",
               transaction_status="approved", transaction_type="purchase", transaction_date="2026-05-02 10:00:00")
    events = raw(spark, "raw_campaign_events", [dict(sent, load_ts=d(2026, 5, 2))], load_ts=True)
    txns = raw(spark, "raw_transactions", [
        dict(buy, load_ts=d(2026, 5, 2, 11)),
        dict(buy, transaction_date="2026-05-02 10:00:01", transaction_status="reversed", load_ts=d(2026, 5, 4, 1)),
        dict(buy, amount="99", load_ts=None)], load_ts=True)
    campaigns = spark.createDataFrame([("X", dt.date(2026, 4, 30), dt.date(2026, 5, 3))],
                                      "campaign_id string, start_date date, end_date date")
    rows = campaign_daily_progress(events, txns, campaigns, AS_OF, days_after=3).orderBy("run_day").collect()
    assert [(r.run_day.day, r.impacted, r.converted, int(r.total_amount)) for r in rows] == [
        (1, 0, 0, 0), (2, 1, 0, 0), (3, 1, 1, 10), (4, 1, 1, 10), (5, 1, 0, 0), (6, 1, 0, 0)]
