"""Readers, writers and generic keyed changes."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from chirpflow.functions.text import keyed_word_columns
from chirpflow.operators import changes, embeddings
from chirpflow.sources import files, keyed
from chirpflow.sources.tables import read_messages


def test_header_csv_and_word_file(spark):
    d = tempfile.mkdtemp(prefix="src-")
    with open(f"{d}/c.csv", "w", encoding="utf-8") as f:
        f.write('Id,Text\n1,"hello, ""world"""\n2,plain\n')
    rows = files.read_header_csv(spark, f"{d}/c.csv").orderBy("Id").collect()
    assert [(r.Id, r.Text) for r in rows] == [(1, 'hello, "world"'), (2, "plain")]
    with open(f"{d}/w.txt", "w", encoding="utf-8") as f:
        f.write("the\n a\n\nthe\nI\n")
    terms = sorted(r.term for r in files.read_word_list(spark, f"{d}/w.txt").collect())
    assert terms == ["", " a", "I", "the"]


def test_json_archive_round_trip(spark, small_dir):
    msgs = read_messages(spark, small_dir)
    path = tempfile.mkdtemp(prefix="arch-") + "/a"
    files.write_json_archive(msgs, path)
    back = files.read_json_archive(spark, path)
    assert back.exceptAll(msgs).count() == 0 and msgs.exceptAll(back).count() == 0
    arr = tempfile.mkdtemp(prefix="arr-")
    with open(os.path.join(arr, "m.json"), "w") as f:
        f.write('[{"id": 1, "text": "a", "user": {"id": 5}}, {"id": 2, "text": "b"}]')
    got = files.read_json_archive(spark, arr, json_array=True).orderBy("id").collect()
    assert [(r.id, r.text, r.user and r.user.id) for r in got] == [(1, "a", 5), (2, "b", None)]


def test_keyed_word_columns(spark):
    df = spark.createDataFrame([(1, "hello big world"), (2, "one")], "key int, text string")
    rows = df.select(*keyed_word_columns("key", "text", "key-")).orderBy("row_key").collect()
    assert [tuple(r) for r in rows] == [("key-1", "hello", "big"), ("key-2", "one", None)]


def _days(n):
    return dt.datetime(2026, 3, 1) + dt.timedelta(n)


LOG = [  # made-up changes: repeated, tied, unknown and without a key
    (1, _days(1), "put", 2, "B"), (1, _days(1), "put", 2, "B"), (2, _days(1), "put", 3, "c"), (3, _days(2), "delete", 1, None),
    (4, _days(1), "delete", 9, None), (5, _days(3), "put", 3, "C"), (7, _days(4), "put", 1, "again"), (6, _days(4), "delete", 1, None),
    (8, _days(5), "drop", 2, None), (9, _days(5), None, 2, None), (10, _days(5), "put", None, "x"), (11, _days(6), "delete", 3, None)]


def test_any_past_state_equals_the_replayed_log(spark):
    table = spark.createDataFrame([(1, "a"), (2, "b"), (4, None)], "k long, v string")
    log = spark.createDataFrame(LOG, "change_id long, changed_at timestamp, action string, k long, v string")
    versions = changes.history(table, log, "k").checkpoint()
    for day in range(8):
        state = {1: "a", 2: "b", 4: None}
        for _, at, action, k, v in sorted(LOG, key=lambda c: (c[1], c[0])):
            if k and at <= _days(day) and action == "put":
                state[k] = v
            elif k and at <= _days(day) and action == "delete":
                state.pop(k, None)
        assert dict(map(tuple, changes.as_of(versions, _days(day)).collect())) == state
        replayed = changes.apply_changes(table, log.where(F.col("changed_at") <= F.lit(_days(day))), ["k"])
        assert dict(map(tuple, replayed.collect())) == state


def test_writing_a_key_again_replaces_its_row(spark, tmp_path):
    for rows in ([(1, "a", None), (2, "b", "x")], [(2, "B", None), (3, "c", None)], [(2, "B", None), (3, "c", None)]):
        keyed.put_rows(spark.createDataFrame(rows, "k long, v string, w string"), f"{tmp_path}/t")
    assert sorted(map(tuple, keyed.read_rows(spark, f"{tmp_path}/t", ["k"]).collect())) == [
        (1, "a", None), (2, "B", None), (3, "c", None)]


def test_context_vectors(spark):
    f = spark.createDataFrame([(1, "aaaa bbbb cccc dddd eeee ffff")], "file_id long, value string")
    v = embeddings.context_vectors(embeddings.one_hot_context(f)).first()
    assert v.centre.size == 6 and v.centre[3] == 1.0
    assert v.context.size == 24 and v.context.numNonzeros() == 4


def test_csv_lines_quote_like_a_csv_writer(spark):
    import csv
    import io
    # Made-up cells exercising separators, quotes, line breaks and nulls.
    cells = [["a", "b;c", 'say "hi"', None, "line\nbreak", " pad "]]
    df = spark.createDataFrame([(cells[0],)], "cells array<string>")
    line = df.select(files.csv_line(F.col("cells"))).first()[0]
    parsed = next(csv.reader(io.StringIO(line), delimiter=";"))
    assert parsed == ["a", "b;c", 'say "hi"', "", "line\nbreak", " pad "]


def test_command_line_runs_a_job(spark, small_dir):
    from chirpflow.__main__ import main
    out = tempfile.mkdtemp(prefix="cli-") + "/counts"
    assert main(["messages.english_word_count", small_dir, out]) == 0
    assert spark.read.parquet(out).count() > 0
