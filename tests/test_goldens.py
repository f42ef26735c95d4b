"""Known answers: hand-worked feed, follow, avatar, text, vocabulary and
window cases."""

import datetime as dt

from pyspark.sql import functions as F

from chirpflow.functions import text as tx
from chirpflow.functions.hashing import avatar_url
from chirpflow.operators import embeddings, forms, graph, social
from chirpflow.operators.sentiment import with_margin, with_known_tokens
from chirpflow.sources.tables import MESSAGE_SCHEMA

T0 = dt.datetime(2026, 3, 1, 12, 0, 0)
# Made-up members, posts and follows for the test.
MEMBERS = [(11, "ines", "ines@mail.test", None, None), (12, "omar", "omar@mail.test", None, None),
           (13, "yuki", "yuki@mail.test", None, None)]
MEMBER_SCHEMA = "id long, username string, email string, about_me string, last_seen timestamp"
POST_SCHEMA = "id long, body string, timestamp timestamp, user_id long, language string"
EDGE_SCHEMA = "follower_id long, followed_id long"


def test_home_feeds_hold_own_and_followed_posts_once(spark):
    """Ines follows Yuki twice and herself, Omar follows nobody, Yuki
    follows Omar and an account that is gone."""
    members = spark.createDataFrame(MEMBERS, MEMBER_SCHEMA)
    day = dt.timedelta(days=1)
    posts = spark.createDataFrame([
        (101, "tea at noon", T0, 13, "en"), (102, "rain again", T0 + 2 * day, 11, "en"),
        (103, "", T0 + day, 13, None), (104, "lost my keys", T0 - day, 12, "en"),
        (105, "from a closed account", T0 + 3 * day, 99, "en")], POST_SCHEMA)
    followers = spark.createDataFrame([(11, 13), (11, 13), (11, 11), (13, 12), (13, 98)], EDGE_SCHEMA)
    got = {}
    for r in social.home_feeds(members, followers, posts).orderBy("reader_id", "rank").collect():
        got.setdefault(r.reader_id, []).append(r.post_id)
    assert got == {11: [102, 103, 101], 12: [104], 13: [103, 101, 104]}


def test_feed_ties_break_by_newer_id(spark):
    members = spark.createDataFrame(MEMBERS[:1], MEMBER_SCHEMA)
    posts = spark.createDataFrame([(10, "a", T0, 11, "en"), (11, "b", T0, 11, "en"),
                                   (12, "c", None, 11, "en")], POST_SCHEMA)
    feed = social.home_feeds(members, spark.createDataFrame([], EDGE_SCHEMA), posts)
    assert [r.post_id for r in feed.orderBy("rank").collect()] == [11, 10]


def test_follow_then_unfollow(spark):
    members = spark.createDataFrame(MEMBERS[:2], MEMBER_SCHEMA)
    empty = spark.createDataFrame([], EDGE_SCHEMA)
    acts_schema = "action_id long, acted_at timestamp, follower_id long, followed_id long, action string"
    follow = spark.createDataFrame([(1, T0, 11, 12, " Follow ")], acts_schema)
    after = forms.apply_follow_actions(empty, follow, members)
    counts = {r.id: (r.followers, r.following) for r in social.follow_counts(members, after).collect()}
    assert counts == {11: (0, 1), 12: (1, 0)}
    assert social.is_following(spark.createDataFrame([(11, 12), (12, 11)], EDGE_SCHEMA), after) \
        .orderBy("follower_id").select("following").collect() == [(True,), (False,)]
    unfollow = spark.createDataFrame([(1, T0, 11, 12, "follow"), (2, T0 + dt.timedelta(1), 11, 12, "unfollow")],
                                     acts_schema)
    gone = forms.apply_follow_actions(after, unfollow, members)
    counts = {r.id: (r.followers, r.following) for r in social.follow_counts(members, gone).collect()}
    assert counts == {11: (0, 0), 12: (0, 0)}


def test_self_and_unknown_follows_are_refused(spark):
    members = spark.createDataFrame(MEMBERS[:2], MEMBER_SCHEMA)
    acts = spark.createDataFrame([(1, T0, 11, 11, "follow"), (2, T0, 11, 99, "follow"), (3, T0, 12, 11, "FOLLOW")],
                                 "action_id long, acted_at timestamp, follower_id long, followed_id long, "
                                 "action string")
    edges = forms.apply_follow_actions(spark.createDataFrame([], EDGE_SCHEMA), acts, members)
    assert edges.collect() == [(12, 11)]


def test_avatar_url(spark):
    df = spark.createDataFrame([("john@example.com",)], "email string")
    url = df.select(avatar_url("email", 128)).first()[0]
    assert url.endswith("d4c74594d841139328695756648b6bd6?d=identicon&s=128")


def _tokens(spark, text, fn):
    return spark.createDataFrame([(text,)], "t string").select(fn(F.col("t"))).first()[0]


def test_masking_and_tokens(spark):
    toks = lambda s: _tokens(spark, s, lambda c: tx.words(tx.mask_entities(c)))
    assert toks("RT @bob: Good day http://a.co/x1") == [
        "retweetreplacement", "pseudotwitterreplacement", "good", "day", "linkwebsitereplacement"]
    assert toks("START rt") == ["staretweetreplacement", "rt"]
    assert toks("a@b.com") == ["apseudotwitterreplacement", "com"]
    assert toks("https://a.co/p?q=1") == ["linkwebsitereplacement", "q", "1"]
    assert _tokens(spark, "Don't café", tx.words) == ["don", "t", "café"]
    assert _tokens(spark, "The café is très good", tx.long_words) == ["café", "good"]
    assert _tokens(spark, "a.b.", tx.sentence_pieces) == ["a", "b", ""]


def test_vocabulary_counts_and_scores(spark):
    vocab = spark.createDataFrame([("a",), ("b",)], "term string")
    df = spark.createDataFrame([(1, ["b", "z", "b"])], "id long, raw array<string>")
    kept = with_known_tokens(df, "raw", vocab, ["id"]).first().tokens
    assert kept == ["b", "b"]
    weights = spark.createDataFrame([("good", 1.0), ("bad", -1.0)], "term string, weight double")
    msgs = spark.createDataFrame([(1, ["good"]), (2, ["good", "bad"]), (3, ["zzz"])],
                                 "id long, tokens array<string>")
    preds = {r.id: r.prediction for r in with_margin(msgs, "tokens", weights, ["id"]).collect()}
    assert preds == {1: 1, 2: 0, 3: 0}


def test_skipgram_windows(spark):
    sents = spark.createDataFrame([(1, 0, ["a", "b", "c", "d", "e"]), (2, 0, ["a", "c", "c", "d", "e"])],
                                  "file_id long, sentence_no int, tokens array<string>")
    pairs = [(r.file_id, r.centre, r.context) for r in embeddings.skipgram_pairs(sents).collect()]
    assert sorted(pairs) == [(1, "c", "a"), (1, "c", "b"), (1, "c", "d"), (1, "c", "e")]


def test_positional_context_starts_at_fourth_word(spark):
    files = spark.createDataFrame([(1, "aaaa bbbb cccc dddd eeee ffff"), (2, "aaaa bbbb")],
                                  "file_id long, value string")
    rows = embeddings.positional_context(files).collect()
    assert [(r.file_id, r.pos, r.centre, r.m2, r.m1, r.p1, r.p2) for r in rows] == [
        (1, 3, "dddd", "bbbb", "cccc", "eeee", "ffff")]


def test_mention_adjacency_keeps_order_and_empties(spark):
    msgs = spark.createDataFrame([
        (1, "x", "t", "en", (1, "u1"), ([(2,), (3,)],)),
        (2, "x", "t", "en", (1, "u1"), ([(2,)],)),
        (3, "x", "t", "en", (4, "u4"), None)], MESSAGE_SCHEMA)
    adj = {r.author_id: r.mentioned for r in graph.mention_adjacency(msgs).collect()}
    assert adj == {1: [2, 3, 2], 4: []}
    size = graph.mention_graph_size(msgs).first()
    assert (size.emitters, size.nodes) == (2, 4)


def test_large_lookup_tables_take_the_join_path(spark, monkeypatch):
    from chirpflow.operators import sentiment
    monkeypatch.setattr(sentiment, "INLINE_TERMS_MAX", 0)
    monkeypatch.setattr(sentiment, "INLINE_WEIGHT_VALUES_MAX", 0)
    vocab = spark.createDataFrame([("a",), ("b",), ("c",)], "term string")
    df = spark.createDataFrame([(1, ["b", "z", "a", "b"]), (2, []), (3, None)],
                               "id long, raw array<string>")
    kept = {r.id: r.tokens for r in with_known_tokens(df, "raw", vocab, ["id"]).collect()}
    assert kept == {1: ["b", "a", "b"], 2: [], 3: []}
    weights = spark.createDataFrame([("a", 0.5), ("b", -0.25), ("q", 3.0)], "term string, weight double")
    toks = with_known_tokens(df, "raw", vocab, ["id"])
    got = {r.id: (r.margin, r.prediction) for r in with_margin(toks, "tokens", weights, ["id"]).collect()}
    assert got == {1: (0.0, 0), 2: (0.0, 0), 3: (0.0, 0)}
    weights = spark.createDataFrame([("a", 0.5), ("b", 0.25)], "term string, weight double")
    got = {r.id: (r.margin, r.prediction) for r in with_margin(toks, "tokens", weights, ["id"]).collect()}
    assert got == {1: (1.0, 1), 2: (0.0, 0), 3: (0.0, 0)}


def test_one_hot_long_form_path_matches(spark, monkeypatch):
    files = spark.createDataFrame([(1, "aaaa bbbb cccc dddd eeee ffff gggg aaaa"), (2, "zzzz yyyy")],
                                  "file_id long, value string")
    small = sorted(embeddings.one_hot_context(files).collect())
    monkeypatch.setattr(embeddings, "MAX_BROADCAST_ROWS", 0)
    large = sorted(embeddings.one_hot_context(files).collect())
    assert small == large and len(small) == 3
    assert small[0].centre_idx == 3 and small[0].vocab_size == 9


def test_two_stage_ordered_lists_match_one_stage(spark, mid_dir, monkeypatch):
    from chirpflow.operators import common
    from chirpflow.plans import social as social_plans
    from chirpflow.sources.tables import read_messages

    rows = spark.createDataFrame(
        [(1, 5, ["e"]), (1, 1, ["a", "b"]), (1, 3, []), (1, 3, ["c"]), (2, 9, ["z"]), (1, 4, ["d"])],
        "g long, o long, v array<string>")
    one = {r.g: r.out for r in common.ordered_lists(rows, ["g"], "o", "v", "out").collect()}
    two = {r.g: r.out for r in common.ordered_lists(rows, ["g"], "o", "v", "out", 1).collect()}
    assert one == two == {1: ["a", "b", "c", "d", "e"], 2: ["z"]}
    msgs = read_messages(spark, mid_dir)
    single = sorted(tuple(r) for r in graph.mention_adjacency(msgs).collect())
    daily = sorted(tuple(r) for r in social_plans.concat_daily_posts(spark, mid_dir).collect())
    monkeypatch.setattr(common, "ROWS_PER_BUCKET", 50)
    assert sorted(tuple(r) for r in graph.mention_adjacency(msgs).collect()) == single
    assert sorted(tuple(r) for r in social_plans.concat_daily_posts(spark, mid_dir).collect()) == daily


def test_message_scorer_paths_agree(spark, mid_dir, monkeypatch):
    from chirpflow.operators import sentiment
    from chirpflow.sources.tables import read_table
    msgs = spark.read.parquet(f"{mid_dir}/tweets.parquet").select("id", "text") \
        .dropDuplicates(["id"])
    words, weights = read_table(spark, mid_dir, "word_list"), read_table(spark, mid_dir, "term_weights")

    def run():
        scorer = sentiment.MessageScorer(words, weights)
        return sorted(tuple(r) for r in scorer.score(scorer.tokens(msgs, "text", ["id"]), "tokens", ["id"])
                      .select("id", "tokens", "margin", "prediction").collect())
    inline = run()
    monkeypatch.setattr(sentiment, "INLINE_TERMS_MAX", 0)
    monkeypatch.setattr(sentiment, "INLINE_WEIGHT_VALUES_MAX", 0)
    assert run() == inline


def test_context_windows_drop_words_equal_to_the_centre(spark):
    sents = spark.createDataFrame([(1, 0, ["a", "c", "c", "d", "e"])],
                                  "file_id long, sentence_no int, tokens array<string>")
    got = {r.pos: r.context for r in embeddings.context_windows(sents).collect()}
    assert got == {0: ["c", "c"], 1: ["a", "d"], 2: ["a", "d", "e"], 3: ["c", "c", "e"], 4: ["c", "d"]}


def test_form_rules_treat_unicode_spaces_as_white_space(spark):
    # Made-up forms: a no-break-space username, a good sign-up, a bad email.
    forms_df = spark.createDataFrame([
        (1, "register", None, "\u00a0\u2003", "a@b.co", None, "pw", "pw"),
        (2, "register", None, "ann", "ann@example.org", None, "pw", "pw"),
        (3, "register", None, "bob", "bob@ x.org", None, "pw", "px")],
        "request_id long, form string, user_id long, username string, email string, about_me string, "
        "password string, password_repeat string").withColumn("submitted_at", F.current_timestamp())
    got = {r.request_id: r.reasons for r in forms.validate_forms(forms_df).collect()}
    assert got == {1: ["username_missing"], 2: [], 3: ["email_shape", "password_mismatch"]}


def test_daily_text_orders_by_time_then_id_for_any_ids(spark):
    posts = spark.createDataFrame([
        (9_000_000_000_000_000_000, "late", T0 + dt.timedelta(microseconds=1), 1, "en"),
        (-5, "first", T0, 1, "en"), (7, "second", T0, 1, "en")], POST_SCHEMA)
    row = social.concat_daily_posts(posts).first()
    assert (row.text, row.n_posts) == ("first second late", 3)


def test_row_numbers_same_on_both_paths(spark, mid_dir):
    from chirpflow.operators.common import row_number_in_groups
    posts = spark.read.parquet(f"{mid_dir}/posts.parquet").where("user_id IS NOT NULL AND timestamp IS NOT NULL")
    order = [F.desc("timestamp"), F.desc("id")]
    a = row_number_in_groups(posts.select("id", "user_id", "timestamp"), ["user_id"], order, total="t")
    b = row_number_in_groups(posts.select("id", "user_id", "timestamp"), ["user_id"], order, total="t",
                             single_task_max=0)
    cols = ["id", "user_id", "n", "t"]
    assert sorted(tuple(r) for r in a.select(*cols).collect()) == sorted(tuple(r) for r in b.select(*cols).collect())
