"""Jobs over the posting app's tables: follows, feeds, timelines, forms."""

from __future__ import annotations

import datetime as dt
import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chirpflow.functions.dates import age_seconds, long_date, utc_hour
from chirpflow.functions.hashing import avatar_url
from chirpflow.functions.text import keyed_word_columns
from chirpflow.operators import changes, forms, social
from chirpflow.session import new_run_dir, shared_dir
from chirpflow.sources.keyed import put_rows, read_rows
from chirpflow.sources.tables import read_table

AS_OF = dt.datetime(2026, 4, 1, 0, 0, 0)


def _t(spark: SparkSession, base: str, name: str) -> DataFrame:
    return read_table(spark, base, name)


def _stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written as a new table and read back."""
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def follow_counts(spark: SparkSession, base: str) -> DataFrame:
    return social.follow_counts(_t(spark, base, "members"), _t(spark, base, "followers"))


def follow_lists(spark: SparkSession, base: str) -> DataFrame:
    return social.follow_lists(_t(spark, base, "members"), _t(spark, base, "followers"))


def is_following(spark: SparkSession, base: str) -> DataFrame:
    return social.is_following(_t(spark, base, "follow_actions"), _t(spark, base, "followers"))


def mutual_follows(spark: SparkSession, base: str) -> DataFrame:
    return social.mutual_follows(_t(spark, base, "followers"))


def follow_suggestions(spark: SparkSession, base: str) -> DataFrame:
    return social.follow_suggestions(_t(spark, base, "members"), _t(spark, base, "followers"))


def home_feeds(spark: SparkSession, base: str) -> DataFrame:
    return social.home_feeds(_t(spark, base, "members"), _t(spark, base, "followers"),
                             _t(spark, base, "posts"))


def global_feed(spark: SparkSession, base: str) -> DataFrame:
    return social.global_feed(_t(spark, base, "posts"), _t(spark, base, "members"))


def author_feed(spark: SparkSession, base: str) -> DataFrame:
    return social.author_feed(_t(spark, base, "posts"))


def paginate_author_posts(spark: SparkSession, base: str) -> DataFrame:
    return social.paginate_author_posts(_t(spark, base, "posts"))


def last_activity(spark: SparkSession, base: str) -> DataFrame:
    return social.last_activity(_t(spark, base, "members"), _t(spark, base, "posts"),
                                _t(spark, base, "follow_actions"), _t(spark, base, "registrations"))


def avatar_urls(spark: SparkSession, base: str, size: int = 128) -> DataFrame:
    return _t(spark, base, "members").select("id", avatar_url("email", size).alias("url"))


def post_age(spark: SparkSession, base: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    posts = _t(spark, base, "posts").where(F.col("timestamp").isNotNull())
    return posts.select("id", age_seconds("timestamp", as_of).alias("age_seconds"),
                        long_date("timestamp").alias("long_date"))


def foreign_language_posts(spark: SparkSession, base: str, locale: str = "en") -> DataFrame:
    posts = _t(spark, base, "posts")
    return posts.where(F.col("language").isNotNull() & (F.col("language") != "")
                       & (F.col("language") != locale)).select("id", "language")


def first_rows(spark: SparkSession, base: str, n: int = 10) -> DataFrame:
    return _t(spark, base, "members").select("id", "username", "email").orderBy("id").limit(n)


def lookup_members(spark: SparkSession, base: str) -> DataFrame:
    """Resolve submitted usernames and emails to the members holding them."""
    regs = _t(spark, base, "registrations")
    members = _t(spark, base, "members")
    names = (regs.select(F.col("username").alias("probe")).where(F.col("probe").isNotNull()).distinct()
             .join(members.select(F.col("username").alias("probe"), F.col("id").alias("member_id")), "probe")
             .withColumn("kind", F.lit("username")))
    mails = (regs.select(F.col("email").alias("probe")).where(F.col("probe").isNotNull()).distinct()
             .join(members.select(F.col("email").alias("probe"), F.col("id").alias("member_id")), "probe")
             .withColumn("kind", F.lit("email")))
    return names.unionByName(mails).select("kind", "probe", "member_id")


def concat_daily_posts(spark: SparkSession, base: str) -> DataFrame:
    return social.concat_daily_posts(_t(spark, base, "posts"))


def post_word_cells(spark: SparkSession, base: str) -> DataFrame:
    """Cells for bulk load, written as a long-form table and read back."""
    return _stored(social.post_word_cells(_t(spark, base, "posts")), "post_word_cells")


def post_word_columns(spark: SparkSession, base: str) -> DataFrame:
    """Posts under the row key ``test<id>`` with their first two words as
    columns, in one table for each ``base``, where a rerun replaces rows."""
    rows = _t(spark, base, "posts").where(F.col("body").isNotNull()).select(*keyed_word_columns("id", "body", "test"))
    named = rows.withColumnsRenamed({"word0": "first_word", "word1": "second_word"})
    table = f"{shared_dir(spark)}/post_words-{zlib.crc32(base.encode()):08x}"
    put_rows(named, table)
    return read_rows(spark, table, ["row_key"])


def apply_post_changes(spark: SparkSession, base: str) -> DataFrame:
    """Posts after a log of puts and deletes, written as a new table."""
    return _stored(changes.apply_changes(_t(spark, base, "posts"), _t(spark, base, "post_changes"), ["id"]), "posts")


def post_history(spark: SparkSession, base: str) -> DataFrame:
    """Every version of each post with the time it held, stored as a table;
    ``changes.as_of`` reads the posts of any time from it."""
    return _stored(changes.history(_t(spark, base, "posts"), _t(spark, base, "post_changes"), "id"), "post_history")


def unseen_feed_posts(spark: SparkSession, base: str) -> DataFrame:
    """Posts by followed accounts since each member's last visit."""
    return social.unseen_posts(_t(spark, base, "members"), _t(spark, base, "followers"), _t(spark, base, "posts"))


def post_reach(spark: SparkSession, base: str) -> DataFrame:
    """Each post with the number of accounts that followed its author then."""
    return social.post_reach(_t(spark, base, "posts"), _t(spark, base, "followers"), _t(spark, base, "follow_actions"),
                             _t(spark, base, "members"))


def member_visits(spark: SparkSession, base: str) -> DataFrame:
    """Each member's visits, with their start, end and number of actions."""
    return social.member_visits(_t(spark, base, "members"), _t(spark, base, "posts"), _t(spark, base, "follow_actions"),
                                _t(spark, base, "registrations"))


def validate_registrations(spark: SparkSession, base: str) -> DataFrame:
    return forms.validate_forms(_t(spark, base, "registrations"))


def apply_follow_actions(spark: SparkSession, base: str) -> DataFrame:
    """The follow edges after the requests, written as a new table."""
    edges = forms.apply_follow_actions(_t(spark, base, "followers"), _t(spark, base, "follow_actions"),
                                       _t(spark, base, "members"))
    return _stored(edges, "followers")


def register_members(spark: SparkSession, base: str) -> DataFrame:
    """Accepted sign-ups, written as a table of their own to append to the
    members, as are the refused forms."""
    members = _t(spark, base, "members")
    accepted, refused = forms.register_members(_t(spark, base, "registrations"), members)
    _stored(refused, "refused_forms")
    return _stored(accepted, "new_members")


def edit_profiles(spark: SparkSession, base: str) -> DataFrame:
    snap = forms.edit_profiles(_t(spark, base, "registrations"), _t(spark, base, "members"))
    return _stored(snap, "members")


# ---------------------------------------------------------------- expected-result SQL
_EDGES = ("SELECT DISTINCT follower_id, followed_id FROM followers "
          "WHERE follower_id IS NOT NULL AND followed_id IS NOT NULL")

FOLLOW_COUNTS_SQL = f"""
WITH e AS ({_EDGES})
SELECT m.id,
       (SELECT count(*) FROM e WHERE e.followed_id = m.id)::BIGINT AS followers,
       (SELECT count(*) FROM e WHERE e.follower_id = m.id)::BIGINT AS following
FROM members m
"""

FOLLOW_LISTS_SQL = f"""
WITH e AS ({_EDGES}),
b AS (SELECT follower_id AS user_id, 'following' AS direction, followed_id AS other_id FROM e
      UNION ALL SELECT followed_id, 'follower', follower_id FROM e)
SELECT b.user_id, b.direction, b.other_id, o.username AS other_username
FROM b JOIN (SELECT DISTINCT id FROM members) u ON u.id = b.user_id
LEFT JOIN members o ON o.id = b.other_id
"""

IS_FOLLOWING_SQL = f"""
WITH p AS (SELECT DISTINCT follower_id, followed_id FROM follow_actions
           WHERE follower_id IS NOT NULL AND followed_id IS NOT NULL),
e AS ({_EDGES})
SELECT p.follower_id, p.followed_id, (e.follower_id IS NOT NULL) AS following
FROM p LEFT JOIN e USING (follower_id, followed_id)
"""

POST_WORD_COLUMNS_SQL = """
SELECT 'test' || id AS row_key, string_split(body, ' ')[1] AS first_word, string_split(body, ' ')[2] AS second_word
FROM posts WHERE body IS NOT NULL
"""

APPLY_POST_CHANGES_SQL = """
WITH c AS (SELECT * FROM post_changes WHERE id IS NOT NULL AND action IN ('put', 'delete')
           QUALIFY row_number() OVER (PARTITION BY id ORDER BY changed_at DESC, change_id DESC) = 1)
SELECT id, body, timestamp, user_id, language FROM posts WHERE id NOT IN (SELECT id FROM c)
UNION ALL
SELECT id, body, timestamp, user_id, language FROM c WHERE action = 'put'
"""

POST_REACH_SQL = f"""
WITH s AS (SELECT follower_id AS a, followed_id AS b, NULL::TIMESTAMPTZ AS at, -1 AS action_id, 'follow' AS action FROM ({_EDGES})
           UNION ALL
           SELECT follower_id, followed_id, acted_at, action_id, lower(trim(action)) FROM follow_actions
           WHERE lower(trim(action)) IN ('follow', 'unfollow')),
k AS (SELECT * FROM s WHERE a <> b AND a IN (SELECT id FROM members) AND b IN (SELECT id FROM members)),
l AS (SELECT p.id, k.a, arg_max(k.action, (coalesce(k.at, '1900-01-01'::TIMESTAMPTZ), k.action_id)) AS action
      FROM posts p JOIN k ON k.b = p.user_id AND (k.at IS NULL OR k.at <= p.timestamp) GROUP BY 1, 2)
SELECT id, user_id, (SELECT count(*) FROM l WHERE l.id = p.id AND l.action = 'follow')::BIGINT AS reach
FROM posts p WHERE user_id IS NOT NULL AND timestamp IS NOT NULL
"""

MUTUAL_FOLLOWS_SQL = f"""
WITH e AS ({_EDGES} AND follower_id <> followed_id)
SELECT a.follower_id AS user_a, a.followed_id AS user_b
FROM e a JOIN e b ON a.follower_id = b.followed_id AND a.followed_id = b.follower_id
WHERE a.follower_id < a.followed_id
"""

FOLLOW_SUGGESTIONS_SQL = f"""
WITH e AS ({_EDGES} AND follower_id <> followed_id),
s AS (SELECT x.follower_id AS a, y.followed_id AS c, count(*)::BIGINT AS score
      FROM e x JOIN e y ON x.followed_id = y.follower_id
      WHERE y.followed_id <> x.follower_id
        AND y.followed_id IN (SELECT id FROM members)
        AND NOT EXISTS (SELECT 1 FROM e z WHERE z.follower_id = x.follower_id AND z.followed_id = y.followed_id)
      GROUP BY 1, 2),
r AS (SELECT a, c, score, row_number() OVER (PARTITION BY a ORDER BY score DESC, c ASC) AS rank FROM s)
SELECT a AS user_id, rank::INTEGER AS rank, c AS candidate_id, score FROM r WHERE rank <= 5
"""

HOME_FEEDS_SQL = f"""
WITH r AS (SELECT DISTINCT id AS reader_id FROM members),
src AS (SELECT DISTINCT reader_id, author_id FROM (
          SELECT e.follower_id AS reader_id, e.followed_id AS author_id FROM ({_EDGES}) e
          UNION ALL SELECT reader_id, reader_id FROM r) s
        WHERE reader_id IN (SELECT reader_id FROM r)),
f AS (SELECT src.reader_id, p.id AS post_id, p.user_id AS author_id, p.body, p.timestamp,
             row_number() OVER (PARTITION BY src.reader_id ORDER BY p.timestamp DESC, p.id DESC) AS rank
      FROM src JOIN posts p ON p.user_id = src.author_id WHERE p.timestamp IS NOT NULL)
SELECT f.reader_id, f.rank::INTEGER AS rank, f.post_id, f.author_id, m.username, f.body, f.timestamp
FROM f LEFT JOIN members m ON m.id = f.author_id WHERE f.rank <= 25
"""

GLOBAL_FEED_SQL = """
WITH t AS (SELECT *, row_number() OVER (ORDER BY timestamp DESC, id DESC) AS rank
           FROM posts WHERE timestamp IS NOT NULL)
SELECT t.rank::INTEGER AS rank, t.id AS post_id, t.user_id, m.username, t.body, t.timestamp
FROM t LEFT JOIN members m ON m.id = t.user_id WHERE t.rank <= 100
"""

AUTHOR_FEED_SQL = """
WITH t AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY timestamp DESC, id DESC) AS rank
           FROM posts WHERE user_id IS NOT NULL AND timestamp IS NOT NULL)
SELECT user_id, rank::INTEGER AS rank, id AS post_id, body, timestamp FROM t WHERE rank <= 25
"""

PAGINATE_AUTHOR_POSTS_SQL = """
WITH t AS (SELECT id, user_id,
                  row_number() OVER (PARTITION BY user_id ORDER BY timestamp DESC, id DESC) AS n,
                  count(*) OVER (PARTITION BY user_id) AS total
           FROM posts WHERE user_id IS NOT NULL AND timestamp IS NOT NULL)
SELECT id AS post_id, user_id, ceil(n / 25)::INTEGER AS page,
       (n - 25 * (ceil(n / 25) - 1))::INTEGER AS slot,
       ceil(n / 25) > 1 AS has_prev, total > 25 AS has_next
FROM t
"""

LAST_ACTIVITY_SQL = """
WITH a AS (SELECT id, last_seen AS ts FROM members
           UNION ALL SELECT user_id, timestamp FROM posts
           UNION ALL SELECT follower_id, acted_at FROM follow_actions
           UNION ALL SELECT user_id, submitted_at FROM registrations)
SELECT m.id, (SELECT max(ts) FROM a WHERE a.id = m.id) AS last_seen FROM members m
"""

AVATAR_URLS_SQL = """
SELECT id, 'https://www.gravatar.com/avatar/' || md5(lower(email)) || '?d=identicon&s=128' AS url
FROM members
"""

POST_AGE_SQL = """
SELECT id,
       trunc((epoch_us(TIMESTAMPTZ '2026-04-01 00:00:00+00') - epoch_us(timestamp)) / 1000000)::BIGINT
         AS age_seconds,
       strftime(timezone('UTC', timestamp), '%B ') || date_part('day', timezone('UTC', timestamp))::VARCHAR
         || strftime(timezone('UTC', timestamp), ', %Y ')
         || (((date_part('hour', timezone('UTC', timestamp)) + 11) % 12) + 1)::VARCHAR
         || strftime(timezone('UTC', timestamp), ':%M %p') AS long_date
FROM posts WHERE timestamp IS NOT NULL
"""

FOREIGN_LANGUAGE_POSTS_SQL = """
SELECT id, language FROM posts WHERE language IS NOT NULL AND language <> '' AND language <> 'en'
"""

FIRST_ROWS_SQL = """
SELECT id, username, email FROM members ORDER BY id LIMIT 10
"""

LOOKUP_MEMBERS_SQL = """
SELECT 'username' AS kind, p.probe, m.id AS member_id
FROM (SELECT DISTINCT username AS probe FROM registrations WHERE username IS NOT NULL) p
JOIN members m ON m.username = p.probe
UNION ALL
SELECT 'email', p.probe, m.id
FROM (SELECT DISTINCT email AS probe FROM registrations WHERE email IS NOT NULL) p
JOIN members m ON m.email = p.probe
"""

CONCAT_DAILY_POSTS_SQL = """
SELECT user_id, timezone('UTC', timestamp)::DATE AS day,
       coalesce(string_agg(body, ' ' ORDER BY timestamp, id), '') AS text,
       count(*)::BIGINT AS n_posts
FROM posts WHERE user_id IS NOT NULL AND timestamp IS NOT NULL
GROUP BY 1, 2
"""

POST_WORD_CELLS_SQL = """
WITH w AS (SELECT id, list_filter(string_split(body, ' '), lambda x: x <> '') AS ws FROM posts WHERE body IS NOT NULL),
u AS (SELECT id, unnest(ws) AS value, generate_subscripts(ws, 1) - 1 AS i FROM w)
SELECT 'post-' || id::VARCHAR AS row_key, 'words' AS family, 'word' || i::VARCHAR AS qualifier, value FROM u
"""

VALIDATE_REGISTRATIONS_SQL = r"""
WITH f AS (SELECT DISTINCT ON (request_id) * FROM registrations ORDER BY request_id),
c AS (SELECT request_id, form,
        list_filter([
          CASE WHEN username IS NULL OR regexp_full_match(username, '\s*') THEN 'username_missing' END,
          CASE WHEN length(username) > 64 THEN 'username_long' END,
          CASE WHEN length(about_me) > 140 THEN 'about_long' END,
          CASE WHEN form = 'register' AND (email IS NULL OR regexp_full_match(email, '\s*')) THEN 'email_missing' END,
          CASE WHEN form = 'register' AND length(email) > 120 THEN 'email_long' END,
          CASE WHEN form = 'register' AND NOT (email IS NULL OR regexp_full_match(email, '\s*'))
                    AND NOT regexp_full_match(email, '[^@\s]+@[^@\s]+\.[^@\s]+') THEN 'email_shape' END,
          CASE WHEN form = 'register' AND (password IS NULL OR password = '') THEN 'password_missing' END,
          CASE WHEN form = 'register' AND password IS NOT NULL AND password <> ''
                    AND password_repeat IS NOT NULL AND password_repeat <> ''
                    AND password <> password_repeat THEN 'password_mismatch' END
        ], lambda x: x IS NOT NULL) AS reasons
      FROM f)
SELECT request_id, form, reasons, len(reasons) = 0 AS valid FROM c
"""

APPLY_FOLLOW_ACTIONS_SQL = rf"""
WITH e AS ({_EDGES}),
a AS (SELECT DISTINCT ON (action_id) action_id, acted_at, follower_id, followed_id,
             lower(regexp_replace(action, '^\s+|\s+$', '', 'g')) AS action
      FROM follow_actions ORDER BY action_id),
l AS (SELECT follower_id, followed_id, arg_max(action, (acted_at, action_id)) AS action
      FROM a WHERE action IN ('follow', 'unfollow') AND follower_id IS NOT NULL AND followed_id IS NOT NULL
      GROUP BY 1, 2)
SELECT follower_id, followed_id FROM e
WHERE (follower_id, followed_id) NOT IN (SELECT (follower_id, followed_id) FROM l WHERE action = 'unfollow')
UNION
SELECT follower_id, followed_id FROM l
WHERE action = 'follow' AND follower_id <> followed_id
  AND follower_id IN (SELECT id FROM members) AND followed_id IN (SELECT id FROM members)
"""

EDIT_PROFILES_SQL = r"""
WITH f AS (SELECT DISTINCT ON (request_id) * FROM registrations WHERE form = 'edit_profile' ORDER BY request_id),
v AS (SELECT f.* FROM f
      WHERE f.user_id IN (SELECT id FROM members)
        AND NOT (f.username IS NULL OR regexp_full_match(f.username, '\s*'))
        AND length(f.username) <= 64 AND coalesce(length(f.about_me), 0) <= 140
        AND NOT EXISTS (SELECT 1 FROM members m WHERE m.username = f.username AND m.id <> f.user_id)),
l AS (SELECT user_id, arg_max((username, about_me, submitted_at), (submitted_at, request_id)) AS e
      FROM v GROUP BY user_id)
SELECT m.id,
       CASE WHEN l.user_id IS NULL THEN m.username ELSE l.e[1] END AS username,
       m.email,
       CASE WHEN l.user_id IS NULL THEN m.about_me ELSE l.e[2] END AS about_me,
       CASE WHEN l.user_id IS NULL THEN m.last_seen ELSE greatest(m.last_seen, l.e[3]) END AS last_seen
FROM members m LEFT JOIN l ON l.user_id = m.id
"""


def follow_graph_components(spark: SparkSession, base: str) -> DataFrame:
    """Connected components of the follow graph, direction ignored: every
    member and every account named in a follow edge, labelled by the
    smallest id of its component, with the component's size."""
    from chirpflow.operators.graph import components

    edges = social.follow_edges(_t(spark, base, "followers"), self_edges=False).select(
        F.col("follower_id").alias("src"), F.col("followed_id").alias("dst"))
    nodes = (_t(spark, base, "members").select(F.col("id").alias("node_id"))
             .unionByName(edges.select(F.col("src").alias("node_id")))
             .unionByName(edges.select(F.col("dst").alias("node_id")))
             .where(F.col("node_id").isNotNull()).distinct())
    return components(nodes, edges)


def hourly_active_members(spark: SparkSession, base: str) -> DataFrame:
    """Distinct members who posted or asked to follow or unfollow someone,
    per UTC hour."""
    acts = (_t(spark, base, "posts").select(F.col("user_id").alias("id"), F.col("timestamp").alias("ts"))
            .unionByName(_t(spark, base, "follow_actions").select(
                F.col("follower_id").alias("id"), F.col("acted_at").alias("ts")))
            .where(F.col("id").isNotNull() & F.col("ts").isNotNull())
            .join(_t(spark, base, "members").select("id"), "id", "left_semi"))
    per_hour = acts.select(utc_hour("ts").alias("hour"), "id").distinct()
    return per_hour.groupBy("hour").agg(F.count(F.lit(1)).alias("active"))


def tag_post_languages(spark: SparkSession, base: str) -> DataFrame:
    """Guess languages of posts stored without one; the tags are written
    back as a new posts table."""
    from chirpflow.operators import language

    posts = _t(spark, base, "posts")
    body_ok = F.col("body").isNotNull() & (F.col("body") != "")
    known = posts.where(F.col("language").isin(*language.LANGUAGES) & body_ok)
    unknown = posts.where((F.col("language").isNull() | (F.col("language") == "")) & body_ok)
    profile, per_lang = language.train_profiles(known)
    tags = language.tag(unknown, profile, per_lang).checkpoint()
    tagged = (posts.join(tags.withColumnRenamed("language", "_tag"), "id", "left")
              .withColumn("language", F.coalesce("_tag", "language")).drop("_tag"))
    _stored(tagged, "posts")
    return tags

REGISTER_MEMBERS_SQL = r"""
WITH f AS (SELECT DISTINCT ON (request_id) * FROM registrations WHERE form = 'register' ORDER BY request_id),
c AS (SELECT f.*,
        coalesce(username IS NOT NULL AND NOT regexp_full_match(username, '\s*')
          AND email IS NOT NULL AND NOT regexp_full_match(email, '\s*')
          AND length(username) <= 64 AND length(email) <= 120
          AND regexp_full_match(email, '[^@\s]+@[^@\s]+\.[^@\s]+')
          AND password IS NOT NULL AND password <> '' AND password_repeat IS NOT NULL
          AND password = password_repeat, false) AS field_ok,
        coalesce(username IN (SELECT username FROM members WHERE username IS NOT NULL), false) AS name_taken,
        coalesce(email IN (SELECT email FROM members WHERE email IS NOT NULL), false) AS mail_taken
      FROM f),
k AS (SELECT * FROM c WHERE field_ok AND NOT name_taken AND NOT mail_taken),
a AS (SELECT k.* FROM k WHERE NOT EXISTS (
        SELECT 1 FROM k k2 WHERE (k2.username = k.username OR k2.email = k.email)
          AND (k2.submitted_at, k2.request_id) < (k.submitted_at, k.request_id)))
SELECT request_id, (SELECT max(id) FROM members) + row_number() OVER (ORDER BY submitted_at, request_id) AS id,
       username, email, submitted_at AS last_seen
FROM a
"""

HOURLY_ACTIVE_MEMBERS_SQL = """
WITH a AS (SELECT user_id AS id, timestamp AS ts FROM posts
           UNION ALL SELECT follower_id, acted_at FROM follow_actions)
SELECT date_trunc('hour', ts) AS hour, count(DISTINCT id)::BIGINT AS active
FROM a WHERE id IS NOT NULL AND ts IS NOT NULL AND id IN (SELECT id FROM members)
GROUP BY 1
"""

UNSEEN_FEED_POSTS_SQL = """
WITH e AS (SELECT DISTINCT follower_id, followed_id FROM followers WHERE follower_id <> followed_id),
u AS (SELECT m.id, p.user_id, p.timestamp FROM members m JOIN e ON e.follower_id = m.id
      JOIN posts p ON p.user_id = e.followed_id
      WHERE p.timestamp IS NOT NULL AND (m.last_seen IS NULL OR p.timestamp > m.last_seen))
SELECT m.id, count(u.user_id) AS unseen, count(DISTINCT u.user_id) AS authors, max(u.timestamp) AS newest
FROM members m LEFT JOIN u USING (id) GROUP BY m.id
"""

MEMBER_VISITS_SQL = """
WITH a AS (SELECT user_id, timestamp AS t FROM posts
           UNION ALL SELECT follower_id, acted_at FROM (SELECT DISTINCT ON (action_id) * FROM follow_actions)
           UNION ALL SELECT user_id, submitted_at FROM (SELECT DISTINCT ON (request_id) * FROM registrations)),
b AS (SELECT *, lag(t) OVER (PARTITION BY user_id ORDER BY t) AS before
      FROM a WHERE t IS NOT NULL AND user_id IN (SELECT id FROM members)),
v AS (SELECT *, count(*) FILTER (WHERE before IS NULL OR t - before > INTERVAL 30 MINUTE)
                  OVER (PARTITION BY user_id ORDER BY t RANGE UNBOUNDED PRECEDING) AS visit FROM b)
SELECT user_id, min(t) AS started_at, max(t) AS ended_at, count(*) AS actions FROM v GROUP BY user_id, visit
"""

POST_HISTORY_SQL = """
WITH c AS (SELECT id, changed_at, arg_max(post_changes, change_id) AS c FROM post_changes
           WHERE id IS NOT NULL AND action IN ('put', 'delete') GROUP BY id, changed_at),
v AS (SELECT id, changed_at, c.action, c.body, c.timestamp, c.user_id, c.language FROM c
      UNION ALL SELECT id, NULL, 'put', body, timestamp, user_id, language FROM posts),
h AS (SELECT *, lead(changed_at) OVER (PARTITION BY id ORDER BY changed_at NULLS FIRST) AS valid_to FROM v)
SELECT id, changed_at AS valid_from, valid_to, body, timestamp, user_id, language FROM h WHERE action = 'put'
"""
