"""Cases that once went wrong: long chains, odd payloads, stored layouts."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from chirpflow.functions.hashing import with_row_key
from chirpflow.functions.payloads import with_decoded
from chirpflow.operators import forms, graph, models, pages
from chirpflow.plans import pages as page_jobs
from chirpflow.session import new_run_dir
from chirpflow.sources import files


def test_long_chain_is_one_component(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(130)], "src long, dst long")
    nodes = spark.range(140).withColumnRenamed("id", "node_id")
    sizes = {r.component_id: r["size"] for r in graph.components(nodes, edges).collect()}
    assert sizes == {0: 131, **{i: 1 for i in range(131, 140)}}


@pytest.mark.parametrize("edges_per_task", [20, 500_000])
def test_components_are_right_in_one_task_and_in_many(spark, edges_per_task):
    draw = random.Random(3)
    edges = [(draw.randrange(150), draw.randrange(150)) for _ in range(75)] + [(7, 7)]
    edges += [(i, i + 1) for i in range(200, 260)] + [(300, i) for i in range(400, 460)]  # a chain and a hub
    label = {x: x for edge in edges for x in edge if edge[0] != edge[1]}
    for _ in label:
        for a, b in edges:
            if a != b:
                label[a] = label[b] = min(label[a], label[b])
    rows = graph.component_labels(spark.createDataFrame(edges, "src long, dst long"), edges_per_task).collect()
    assert sorted(map(tuple, rows)) == sorted(label.items())


@pytest.mark.parametrize("value, ok", [  # made-up payloads
    ('{"text": "a"}', True), ('\n\t{"text": "a"} \n', True), ('{"id": "x", "text": "a"}', True),
    ('{"text": "a"} more', False), ('{"text": "a"} {"text": "b"}', False), ('{} ] [ {}', False),
    ("{'text': 'a'}", False), ('{"text": "a', False), ("[1]", False), ("", False), (None, False)])
def test_only_one_whole_json_object_is_decoded(spark, value, ok):
    row = with_decoded(spark.createDataFrame([(value,)], "value string")).first()
    assert row.ok is ok
    assert (row.msg is not None) is ok
    if ok:
        assert row.msg.text == "a"


def test_row_keys_do_not_depend_on_files(spark):
    rows = spark.createDataFrame([(i % 7, None if i % 5 == 0 else "t") for i in range(100)], "a int, b string")
    keys = []
    for parts in (1, 9):
        path = new_run_dir(spark, "layout")
        rows.orderBy(F.rand(parts)).repartition(parts).write.parquet(path)
        keys.append({tuple(r) for r in with_row_key(spark.read.parquet(path)).collect()})
    assert keys[0] == keys[1]
    assert len({k[-1] for k in keys[0]}) == 100


def test_email_with_line_break_is_refused(spark):
    form = spark.createDataFrame([(1, "register", "ines", "a@b.co\n", None, "x", "x")],
                                 "request_id long, form string, username string, email string, "
                                 "about_me string, password string, password_repeat string")
    assert forms.validate_forms(form).first().reasons == ["email_shape"]


def test_page_values_with_bare_signs_and_capitals(spark):
    html = '<SPAN DATA-FIELD="last">5 < 6 ok</SPAN>'
    page = spark.createDataFrame([(1, "u", dt.datetime(2026, 3, 1), html)],
                                 "page_id long, url string, fetched_at timestamp, html string")
    assert pages.element_value(html, "span", "data-field", "last") == "5 < 6 ok"
    assert pages.element_values(page, "span", "data-field", "last").count() == 1


@pytest.mark.parametrize("classifier", ["logistic", "forest", "bayes"])
def test_classifiers_fit_a_small_corpus_with_an_unseen_label(spark, classifier):
    rows = spark.createDataFrame(
        [(4 * (i % 2), f"word{i % 2} other{i}", "train" if i % 3 else "test") for i in range(30)] + [(2, "rare", "test")],
        "polarity int, text string, part string")
    scored = models.fit_tfidf(rows, classifier).transform(rows)
    assert scored.where("prediction is not null").count() == 31


def test_text_files_are_read_whole(spark):
    path = new_run_dir(spark, "whole")
    spark.createDataFrame([("one\ntwo. three",)], "value string").write.text(path)
    assert [r["value"].strip() for r in files.read_text_files(spark, path).collect()] == ["one\ntwo. three"]


def test_quote_bars_take_plain_prices_only(spark, tmp_path):
    def page(hour: int, value: str) -> tuple:  # made-up quote pages
        return hour, "u", dt.datetime(2026, 3, 1, hour, tzinfo=dt.timezone.utc), f'<span data-field="last">{value}</span>'

    rows = [page(1, " 1,002.50 "), page(2, "n/a"), page(3, "7"), page(4, "2000"), page(5, "10"), page(6, "-3")]
    spark.createDataFrame(rows, "page_id long, url string, fetched_at timestamp, html string").write.parquet(
        f"{tmp_path}/web_pages.parquet")
    assert [tuple(r) for r in page_jobs.daily_quote_bars(spark, str(tmp_path)).collect()] == [
        ("u", dt.date(2026, 3, 1), 1002.5, 2000.0, 7.0, 10.0, 4)]
