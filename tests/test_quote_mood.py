"""Prices next to the messages sent between polls, against a plain version."""

import datetime as dt
import random

from chirpflow.operators.pages import with_mood
from chirpflow.plans.pages import quote_sentiment

T0 = dt.datetime(2026, 3, 1)


def test_mood_between_polls_matches_a_plain_version(spark):
    rng = random.Random(3)
    polls = [(i, rng.choice("ab"), T0 + dt.timedelta(seconds=rng.randint(5, 60)), float(rng.randint(1, 9))) for i in range(60)]
    polls.append((99, "early", T0 - dt.timedelta(days=1), 1.0))
    sent = [(T0 + dt.timedelta(seconds=rng.randint(0, 70)), rng.randint(0, 1)) for _ in range(300)]
    expected, last = set(), {}
    for page, url, at, price in sorted(polls, key=lambda p: (p[2], p[0])):
        since, old = last.get(url, (dt.datetime.min, None))
        counts = [sum(since < t <= at and c == mood for t, c in sent) for mood in (0, 1)]
        expected.add((page, url, at, price, None if old is None else price - old, *counts))
        last[url] = at, price
    got = with_mood(spark.createDataFrame(polls, "page_id long, url string, fetched_at timestamp, price double"),
                    spark.createDataFrame(sent, "at timestamp, prediction int"))
    assert {tuple(r) for r in got.collect()} == expected


def test_every_priced_page_has_its_mood(spark, mid_dir):
    rows = quote_sentiment(spark, mid_dir).collect()
    assert rows and len({r.page_id for r in rows}) == len(rows) and sum(r.neg + r.pos for r in rows) > 0
