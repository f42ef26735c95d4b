"""Jobs without an exact SQL form, checked by brute force, round trips
or held-out accuracy."""

import math
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from chirpflow.operators import language, models, pages
from chirpflow.plans import corpus, labelled, messages, social
from chirpflow.session import new_run_dir
from chirpflow.sources.tables import read_table
from tests.sqlcheck import duck


def _mention_graph(base):
    con = duck(base)
    rows = con.execute("""SELECT "user".id, list_transform(entities.user_mentions, lambda x: x.id)
                          FROM tweets""").fetchall()
    nodes, edges = set(), set()
    for a, ms in rows:
        if a is not None:
            nodes.add(a)
        for m in ms or []:
            if m is not None:
                nodes.add(m)
                if a is not None and a != m:
                    edges.add((a, m))
    return nodes, edges


@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_pagerank_matches_power_iteration(spark, request, which):
    base = request.getfixturevalue(which)
    nodes, edges = _mention_graph(base)
    ids = sorted(nodes)
    ix = {v: i for i, v in enumerate(ids)}
    n = len(ids)
    out = defaultdict(list)
    for a, b in edges:
        out[a].append(b)
    r = np.full(n, 1.0 / n)
    for _ in range(1000):
        new = np.full(n, 0.15 / n)
        dangling = sum(r[ix[v]] for v in ids if not out[v])
        new += 0.85 * dangling / n
        for a, targets in out.items():
            for b in targets:
                new[ix[b]] += 0.85 * r[ix[a]] / len(targets)
        if np.abs(new - r).max() < 1e-15:
            r = new
            break
        r = new
    got = {row.node_id: row.rank for row in messages.mention_pagerank(spark, base).collect()}
    assert set(got) == set(ids)
    assert abs(sum(got.values()) - 1.0) < 1e-6
    for v in ids:
        assert abs(got[v] - r[ix[v]]) <= 1e-3 * r[ix[v]], v


@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_components_match_union_find(spark, request, which):
    base = request.getfixturevalue(which)
    nodes, edges = _mention_graph(base)
    parent = {v: v for v in nodes}

    def find(v):
        while parent[v] != v:
            parent[v] = parent[parent[v]]
            v = parent[v]
        return v
    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    comp = {v: find(v) for v in nodes}
    members = defaultdict(list)
    for v, c in comp.items():
        members[c].append(v)
    want = {v: (min(members[c]), len(members[c])) for v, c in comp.items()}
    got = {r.node_id: (r.component_id, r.size) for r in messages.mention_components(spark, base).collect()}
    assert got == want


def test_approximate_jobs_within_tolerance(spark, mid_dir):
    con = duck(mid_dir)
    exact = dict(con.execute(messages.ENGLISH_WORD_COUNT_SQL).fetchall())
    c100 = sorted(exact.values(), reverse=True)[99]
    top = {r.word: r.n for r in messages.approx_top_words(spark, mid_dir).collect()}
    assert len(top) == 100
    for w, n in top.items():
        assert abs(n - exact[w]) <= 0.01 * exact[w]
        assert exact[w] >= 0.98 * c100
    assert all(w in top for w, n in exact.items() if n > 1.02 * c100)
    want = dict(con.execute("""
        SELECT (strptime(created_at, '%a %b %d %H:%M:%S %z %Y') AT TIME ZONE 'UTC')::DATE,
               count(DISTINCT m.id)
        FROM tweets, unnest(entities.user_mentions) AS u(m)
        WHERE lang = 'en' AND m.id IS NOT NULL GROUP BY 1""").fetchall())
    got = {r.day: r.mentioned for r in messages.approx_distinct_mentioned(spark, mid_dir).collect()}
    assert set(got) == set(want)
    assert all(abs(got[d] - want[d]) <= 0.05 * want[d] for d in want)


def test_language_tags_hold_out_accuracy(spark, mid_dir):
    posts = read_table(spark, mid_dir, "posts")
    known = posts.where(F.col("language").isin(*language.LANGUAGES)
                        & F.col("body").isNotNull() & (F.trim("body") != ""))
    fold = F.abs(F.xxhash64("id")) % 5
    train, held = known.where(fold != 0), known.where(fold == 0)
    profile, per_lang = language.train_profiles(train)
    tags = language.tag(held, profile, per_lang)
    joined = held.select("id", F.col("language").alias("truth")).join(tags, "id")
    acc = joined.agg(F.avg((F.col("truth") == F.col("language")).cast("double"))).first()[0]
    assert joined.count() == held.count() and acc >= 0.8, acc
    out = social.tag_post_languages(spark, mid_dir)
    assert set(r.language for r in out.collect()) <= {"en", "es", "fr", "de", ""}


def test_word_vectors_cover_vocabulary_and_neighbours(spark, mid_dir):
    vecs = {r.word: np.array(r.vector, dtype=float) for r in corpus.word_embeddings(spark, mid_dir).collect()}
    con = duck(mid_dir)
    texts = [r[0] for r in con.execute("SELECT value FROM corpus_files").fetchall()]
    import regex
    near, counts = defaultdict(set), Counter()
    for t in texts:
        for sent in t.split("."):
            ws = regex.findall(r"[\p{L}\p{N}_]+", sent.lower())
            counts.update(ws)
            for i, w in enumerate(ws):
                near[w].update(ws[max(0, i - 2):i + 3])
    assert set(vecs) == set(counts)
    assert all(len(v) == 10 and np.isfinite(v).all() for v in vecs.values())
    words = list(vecs)
    mat = np.stack([vecs[w] for w in words])
    mat = mat / np.maximum(np.linalg.norm(mat, axis=1, keepdims=True), 1e-12)
    hits = 0
    top = [w for w, _ in counts.most_common(50)]
    for w in top:
        sims = mat @ mat[words.index(w)]
        sims[words.index(w)] = -2
        hits += words[int(np.argmax(sims))] in near[w]
    assert hits >= 0.6 * len(top), hits


def test_count_model_scores_and_reloads(spark, mid_dir):
    from chirpflow.operators.evaluation import roc_auc
    table = labelled.train_sentiment_counts(spark, mid_dir)
    weights = {r.term: r.weight for r in table.collect()}
    assert all(math.isfinite(w) for w in weights.values())
    vocab = {r.term: r.idx for r in labelled.feature_vocabulary(spark, mid_dir).collect()}
    assert {r.term: r.idx for r in table.collect()} == vocab
    scored = labelled.score_with_table(spark, mid_dir, table)
    assert roc_auc(scored, "margin", "label") >= 0.70
    again = labelled.score_with_table(spark, mid_dir, spark.createDataFrame(table.collect(), table.schema))
    assert scored.exceptAll(again).count() == 0


def test_tfidf_pipeline_reload_predicts_the_same(spark, mid_dir):
    from pyspark.ml import PipelineModel
    rows = labelled._training_rows(spark, mid_dir)
    path = new_run_dir(spark, "model")
    model, report = models.fit_and_report(rows, "logistic", path, min_doc_freq=5)
    rep = {r.split: r for r in report.collect()}
    assert sum(r.rows for r in rep.values()) == rows.count()
    test = rows.where(F.col("part") == "test")
    a = model.transform(test).select("_row_key", "prediction")
    b = PipelineModel.load(path).transform(test).select("_row_key", "prediction")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.mark.parametrize("train", [labelled.train_tfidf_sentiment, labelled.train_sentiment_forest, labelled.train_sentiment_bayes],
                         ids=lambda job: job.__name__)
def test_classifiers_tell_unseen_rows_apart(spark, large_dir, train):
    assert {r.split: r.auc for r in train(spark, large_dir).collect()}["validation"] >= 0.65


def test_sampling_is_stable_and_within_bounds(spark, mid_dir):
    first = {r.polarity: r.n for r in labelled.sample_labelled_rows(spark, mid_dir).collect()}
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    try:
        again = {r.polarity: r.n for r in labelled.sample_labelled_rows(spark, mid_dir).collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert first == again
    totals = {r.polarity: r.n for r in labelled.class_balance(spark, mid_dir).collect()}
    for k, m in totals.items():
        n = first.get(k, 0)
        assert abs(n - 0.4 * m) <= 4 * math.sqrt(0.24 * m) + 1 and n <= m
    parts = {r.part: r.n for r in labelled.split_labelled_rows(spark, mid_dir).collect()}
    total = sum(totals.values())
    assert sum(parts.values()) == total
    for name, p in (("train", 0.6), ("validation", 0.2), ("test", 0.2)):
        assert abs(parts[name] - p * total) <= 4 * math.sqrt(p * (1 - p) * total) + 1


# Made-up pages for the test: a word table, a chart and a quote snapshot.
WORD_PAGE = ("<html><body><table><tr><td>skip</td></tr></table>"
             "<table class='freq'><tr><td>Rank</td><td>Word</td></tr>"
             "<tr><td>1</td><td><a href='/w'>re</a> <i>n.</i></td></tr>"
             "<tr><td>2</td><td> caf&eacute;&nbsp;</td></tr></table></body></html>")
CHART_PAGE = ("<table><tr><th>h</th></tr>"
              "<tr>" + "".join(f"<td>{i}</td>" for i in range(7)) + "<td><b>U+1F600</b> x</td><td>y</td></tr>"
              "<tr>" + "".join(f"<td>{i}</td>" for i in range(7)) + "<td></td><td>y</td></tr>"
              "<tr><td>short</td></tr>"
              "<tr>" + "".join(f"<td>{i}</td>" for i in range(7)) + "<td>U+1F601</td></tr></table>")
QUOTE_PAGE = ('<div><span class="quote-value" data-field="change">+1</span>'
              '<span class="quote-value" data-field="last">2,813.18</span>'
              '<span data-field="last">9</span></div>')


def test_page_extraction_on_made_up_pages(spark):
    df = pd.DataFrame({"page_id": [1, 2, 3, 4], "url": ["u1", "u2", "u3", "u4"],
                       "fetched_at": pd.to_datetime(["2026-03-01"] * 4),
                       "html": [WORD_PAGE, CHART_PAGE, QUOTE_PAGE, "<table><tr><td>cut"]})
    pg = spark.createDataFrame(df)
    rows = sorted((r.page_id, r.row_no, r.cells) for r in pages.html_table_rows(pg, 1).collect())
    assert rows == [(1, 0, ["1", "re n."]), (1, 1, ["2", " café "])]
    last = sorted((r.page_id, r.row_no, r.cells) for r in pages.html_table_rows(pg, -1).collect())
    assert last[:2] == rows and len(last) == 6
    assert pages.html_table_rows(pg, 5).count() == 0
    codes = sorted((r.page_id, r.row_no, r.code) for r in pages.html_symbol_codes(pg).collect())
    assert codes == [(2, 0, "U+1F600"), (2, 3, "U+1F601")]
    vals = [(r.page_id, r.value) for r in pages.element_values(pg).collect()]
    assert vals == [(3, "2,813.18")]


def test_follow_components_match_union_find(spark, mid_dir):
    con = duck(mid_dir)
    edges = con.execute("""SELECT DISTINCT follower_id, followed_id FROM followers
                           WHERE follower_id IS NOT NULL AND followed_id IS NOT NULL
                             AND follower_id <> followed_id""").fetchall()
    nodes = {r[0] for r in con.execute("SELECT id FROM members WHERE id IS NOT NULL").fetchall()}
    nodes |= {a for a, _ in edges} | {b for _, b in edges}
    parent = {v: v for v in nodes}

    def find(v):
        while parent[v] != v:
            parent[v] = parent[parent[v]]
            v = parent[v]
        return v
    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for v in nodes:
        groups[find(v)].append(v)
    want = {v: (min(groups[find(v)]), len(groups[find(v)])) for v in nodes}
    got = {r.node_id: (r.component_id, r.size) for r in social.follow_graph_components(spark, mid_dir).collect()}
    assert got == want


def _regex_codes(html):
    """Independent extraction for chart pages: first table, rows after the
    first, text of the first child of the eighth cell."""
    import html as htmllib
    import re
    m = re.search(r"<table.*?>(.*?)(</table>|$)", html or "", re.S | re.I)
    if not m:
        return []
    rows = re.split(r"<tr[^>]*>", m.group(1), flags=re.I)[1:]
    out = []
    for i, row in enumerate(rows[1:]):
        cells = re.findall(r"<td[^>]*>(.*?)</td>", row, re.S | re.I)
        if len(cells) < 8 or cells[7] == "":
            continue
        cell = cells[7]
        if cell.startswith("<"):
            inner = re.match(r"<(\w+)[^>]*>(.*?)</\1>", cell, re.S)
            text = re.sub(r"<[^>]+>", "", inner.group(2)) if inner else ""
        else:
            text = cell.split("<", 1)[0]
        out.append((i, htmllib.unescape(text)))
    return out


def test_symbol_codes_match_independent_extraction(spark, mid_dir):
    con = duck(mid_dir)
    pages_rows = con.execute("SELECT page_id, html FROM web_pages WHERE url LIKE '%/chart/%'").fetchall()
    want = {(pid, i, c) for pid, h in pages_rows for i, c in _regex_codes(h)}
    chart_ids = {pid for pid, _ in pages_rows}
    got = {(r.page_id, r.row_no, r.code) for r in pages.html_symbol_codes(
        read_table(spark, mid_dir, "web_pages")).collect() if r.page_id in chart_ids}
    assert want and got == want


def test_quote_values_match_independent_extraction(spark, mid_dir):
    import html as htmllib
    import re
    con = duck(mid_dir)
    want = set()
    for pid, h in con.execute("SELECT page_id, html FROM web_pages").fetchall():
        m = re.search(r'<span\b[^>]*\bdata-field="last"[^>]*>(.*?)</span>', h or "", re.S)
        if m and m.group(1) != "":
            inner = m.group(1)
            child = re.match(r"<(\w+)[^>]*>(.*?)</\1>", inner, re.S) if inner.startswith("<") else None
            text = re.sub(r"<[^>]+>", "", child.group(2)) if child else inner.split("<", 1)[0]
            want.add((pid, htmllib.unescape(text)))
    got = {(r.page_id, r.value) for r in pages.element_values(read_table(spark, mid_dir, "web_pages")).collect()}
    assert want and got == want
