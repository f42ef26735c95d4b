"""Page texts, hard negatives and importance resampling against plain versions.

All pages, texts and vectors here are made up for the tests.
"""

import hashlib
import html
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from chirpflow.llm import hard_negatives, importance_resampling, page_text

ARTICLE = "<article><h1>A &amp; B</h1><p>One,\n two&nbsp;three.<p><b>Four<br>five</b><p>x</article>"


@pytest.mark.parametrize("page, text", [
    ("", ""), ("plain  text", "plain text"), ("</p></div>", ""), ("<p>1 < 2<br>3</p><p", "1 < 2 3"),
    (f"<nav><a href=/>Home, sweet, home</a></nav>{ARTICLE}<footer>&copy; us</footer>", "A & B\nOne, two three.\nFour five\nx"),
    (f"<div class='page has sidebar'><div class=ad>{'buy, ' * 90}</div>{ARTICLE}</div>", "A & B\nOne, two three.\nFour five\nx"),
    (f"<div><p>Some text, of some length.</p><p>More</p></div><div id=comments><p>{'me too, ' * 90}</p></div>",
     "Some text, of some length.\nMore"),
    (f"<h2>Top</h2><div><p>{'long text, ' * 30}</p></div><ul><li><a href=/a>a</a><li><a href=/b>b</a></ul>",
     f"Top\n{('long text, ' * 30).strip()}"),
    ("<script>var t = '</p>';</script><style>p{}</style><p>Kept <span class=ad>not this</span> text</p><!-- cut",
     "Kept text"),
    ("<form><p>Your name, please</p></form><![odd]><p>Yes</p>", "Yes"),
])
def test_main_text(page, text):
    assert page_text.main_text(page) == text


def test_articles_come_out_whole(spark, small_dir):
    pages = spark.read.parquet(f"{small_dir}/pages.parquet")
    got = {r.page_id: r for r in page_text.extract_main_text(pages.withColumn("text", F.lit("x"))).collect()}
    for row in pages.collect():
        article = re.search(r"<article>(.*?)(</article>|\Z)", row.html, re.DOTALL).group(1)
        blocks = [" ".join(html.unescape(re.sub("<[^>]*>", "", b)).split()) for b in re.split("</?(?:p|h1)>", article)]
        want = "\n".join(filter(None, blocks))
        assert (got[row.page_id].text, got[row.page_id].n_chars) == (want, len(want))
    odd = spark.createDataFrame([(None, None, None), (1, "u", ""), (1, "u", "")], "page_id long, url string, html string")
    assert [tuple(r) for r in page_text.extract_main_text(odd).collect()] == [(None, None, "", 0)] + [(1, "u", "", 0)] * 2
    assert page_text.extract_main_text(odd.limit(0)).count() == 0


def _plain_negatives(rows, percent=80):
    """Every anchor against every row."""
    out = set()
    for a, label, vector in rows:
        if a % 20:
            continue
        scored = sorted((-int(vector @ v), i, other) for i, other, v in rows)
        for s, positive, _ in [x for x in scored if x[2] == label and x[1] != a][:5]:
            near = [x for x in scored if x[2] != label and percent * -s <= 100 * -x[0] <= 100 * -s][:5]
            out |= {(a, positive, r + 1, i, -s, -t) for r, (t, i, _) in enumerate(near)}
    return out


@pytest.mark.parametrize("spread", [0.2, 1.5])
def test_hard_negatives_match_a_full_comparison(spark, spread):
    rng = np.random.default_rng(int(10 * spread))
    centres = rng.normal(size=(12, 10))
    points = [(i, int(rng.integers(4)), (centres[i % 12] + spread * rng.normal(size=10)) / 4) for i in range(700)]
    points[40:60] = [(i, label, points[0][2]) for i, label, _ in points[40:60]]  # ties
    rows = [(i, v.tolist(), label, "x") for i, label, v in points]
    odd = [(None, [1.0] * 10, 1, "x"), (800, None, 1, "x"), (820, [1.0] * 10, None, "x"), (840, [float("nan")] * 10, 1, "x"),
           (860, [None] * 10, 1, "x"), (880, [], 1, "x"), (900, [9.0], 1, "x"), (901, [9.0], 1, "x"), rows[0], rows[5]]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int, units string")
    got = hard_negatives.hard_negatives(vectors, F.col("vec_id") % 20 == 0, block_rows=150).collect()
    want = _plain_negatives([(i, label, np.floor(256 * v)) for i, label, v in points])
    assert len(got) == len(want) > 300 and {tuple(r) for r in got} == want
    assert hard_negatives.hard_negatives(vectors.limit(0), F.col("vec_id") % 20 == 0).count() == 0


def test_search_stops_before_it_has_seen_all_cells():
    rng = np.random.default_rng(1)
    points = np.repeat(rng.normal(size=(64, 8)) * 100, 100, axis=0) + rng.normal(size=(6400, 8))
    index = hard_negatives.MultiIndex(np.arange(6400), np.zeros(6400), np.floor(points))
    seen, cells = [], index.by_bound
    index.by_bound = lambda query: (seen.append(c) or c for c in cells(query))
    (ids, scores), = index.search(index.units[0], 0, True, [(-math.inf, math.inf)], 5)
    assert sorted(scores.tolist()) == np.sort(index.units @ index.units[0])[-5:].tolist()
    assert sum(end - start for _, start, end in seen) < 3200
    assert [c[0] for c in seen] == sorted((c[0] for c in seen), reverse=True)


def _runs(text, longest):
    words = re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub(b"[A-Z]", lambda m: m.group().lower(), (text or "").encode()))
    return len(words), [b" ".join(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


@pytest.mark.parametrize("longest", [1, 2])
def test_resampling_matches_a_plain_version(spark, longest):
    rng = random.Random(longest)
    pool = ["Été", "the", "The", "x1", "don't", "a_b", "É", "日本", "tail"] + [f"w{i}" for i in range(60)]
    texts = [" ".join(rng.choices(pool, k=rng.randint(0, 60))) for _ in range(400)] + [None, "", "\x00\x7f-"]
    target = [" ".join(rng.choices(pool[:12], k=50)) for _ in range(10)] + [None]
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, weight int")
    got = importance_resampling.resample(docs, spark.createDataFrame([(t,) for t in target], "text string"), longest=longest)
    got = {r.doc_id: tuple(r)[1:] for r in got.collect()}

    def buckets(text):
        return [zlib.crc32(run) % 10_000 for run in _runs(text, longest)[1]]

    corpus, wanted = Counter(b for t in texts for b in buckets(t)), Counter(b for t in target for b in buckets(t))
    s, t = corpus.total() + 10_000, wanted.total() + 10_000
    gain = {b: math.floor(1000 * math.log((wanted[b] + 1) * s / ((corpus[b] + 1) * t))) for b in corpus}
    want = {}
    for i, text in enumerate(texts):
        draw = (int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16) + 0.5) / 2 ** 32
        weight = sum(gain[b] for b in buckets(text))
        want[i] = [len(buckets(text)), weight, weight + math.floor(-1000 * math.log(-math.log(draw))), None]
    fit = sorted((i for i, text in enumerate(texts) if _runs(text, 1)[0] >= 20), key=lambda i: (-want[i][2], i))
    for rank, i in enumerate(fit[:len(fit) // 10], 1):
        want[i][3] = rank
    assert got == {i: tuple(row) for i, row in want.items()}


def test_resampling_of_odd_tables(spark):
    target = spark.createDataFrame([("the",)], "text string")
    docs = spark.createDataFrame([(None, "the " * 30), (None, "the " * 30), *[(3, "a " * 30)] * 18], "doc_id long, text string")
    ranks = sorted((r.rank, r.doc_id) for r in importance_resampling.resample(docs, target).collect() if r.rank)
    assert ranks == [(1, None), (2, None)]
    assert importance_resampling.resample(docs.limit(0), target.limit(0)).count() == 0
