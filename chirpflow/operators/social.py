"""Follow relations, feeds and timelines of the posting app.

The follow table has no key and may repeat edges, so jobs start from the
distinct non-null edge set. Feeds are computed for every reader in one
plan instead of one request at a time.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from chirpflow.functions.dates import utc_date, utc_hour
from chirpflow.operators.common import broadcast_if_small, ordered_lists, row_number_in_groups, running_before

PAGE_SIZE = 25


def newest_first() -> list:
    """Timeline order: newest first, higher id first among equal times."""
    return [F.desc("timestamp"), F.desc("id")]


def follow_edges(followers: DataFrame, self_edges: bool = True) -> DataFrame:
    """Distinct (follower_id, followed_id) pairs with both ids present."""
    e = (followers.select("follower_id", "followed_id")
         .where(F.col("follower_id").isNotNull() & F.col("followed_id").isNotNull()))
    if not self_edges:
        e = e.where(F.col("follower_id") != F.col("followed_id"))
    return e.distinct()


def follow_counts(members: DataFrame, followers: DataFrame) -> DataFrame:
    """Followers and following per member, 0 when none."""
    e = follow_edges(followers)
    inbound = e.groupBy(F.col("followed_id").alias("id")).agg(F.count(F.lit(1)).alias("followers"))
    outbound = e.groupBy(F.col("follower_id").alias("id")).agg(F.count(F.lit(1)).alias("following"))
    return (members.select("id").join(inbound, "id", "left").join(outbound, "id", "left")
            .select("id", F.coalesce("followers", F.lit(0)).alias("followers"),
                    F.coalesce("following", F.lit(0)).alias("following")))


def follow_lists(members: DataFrame, followers: DataFrame) -> DataFrame:
    """One row per edge and direction, with the other end's username."""
    e = follow_edges(followers)
    both = (e.select(F.col("follower_id").alias("user_id"), F.lit("following").alias("direction"),
                     F.col("followed_id").alias("other_id"))
            .unionByName(e.select(F.col("followed_id").alias("user_id"),
                                  F.lit("follower").alias("direction"),
                                  F.col("follower_id").alias("other_id"))))
    names = members.select(F.col("id").alias("other_id"), F.col("username").alias("other_username"))
    return (both.join(members.select(F.col("id").alias("user_id")), "user_id", "left_semi")
            .join(names, "other_id", "left")
            .select("user_id", "direction", "other_id", "other_username"))


def is_following(pairs: DataFrame, followers: DataFrame) -> DataFrame:
    """For distinct requested (follower_id, followed_id) pairs, whether the
    directed edge exists."""
    p = follow_edges(pairs)
    e = follow_edges(followers).withColumn("following", F.lit(True))
    return (p.join(e, ["follower_id", "followed_id"], "left")
            .select("follower_id", "followed_id",
                    F.coalesce("following", F.lit(False)).alias("following")))


def mutual_follows(followers: DataFrame) -> DataFrame:
    """Unordered pairs (user_a < user_b) following each other."""
    e = follow_edges(followers, self_edges=False)
    back = e.select(F.col("followed_id").alias("follower_id"), F.col("follower_id").alias("followed_id"))
    return (e.where(F.col("follower_id") < F.col("followed_id"))
            .join(back, ["follower_id", "followed_id"], "left_semi")
            .select(F.col("follower_id").alias("user_a"), F.col("followed_id").alias("user_b")))


# Accounts with more followers and more followed accounts than this are met in
# ``follow_suggestions`` once for all members that follow the same ones of them.
POPULAR = 100


def follow_suggestions(members: DataFrame, followers: DataFrame, k: int = 5, popular: int = POPULAR) -> DataFrame:
    """Top ``k`` accounts followed by the accounts a member follows.

    score(a, c) = number of b with a->b->c, over c != a that a does not
    follow and that are members. The two-hop join is aggregated on (a, c)
    right away. It would pair every follower of a popular account b with every
    account that b follows. So for these b, candidates are counted and ranked
    once per circle, the set of popular accounts that a member follows. Of a
    circle's ranking, a member needs the first ``k`` besides itself and those
    it follows: others can't be among its best, unless they come by way of
    other accounts too, and then they are in the join.
    """
    e = follow_edges(followers, self_edges=False).checkpoint()
    first = e.select(F.col("follower_id").alias("a"), F.col("followed_id").alias("b"))
    member_ids = members.select(F.col("id").alias("c")).distinct()
    second = (e.select(F.col("follower_id").alias("b"), F.col("followed_id").alias("c"))
              .join(member_ids, "c", "left_semi"))
    already = e.select(F.col("follower_id").alias("a"), F.col("followed_id").alias("c"))
    hubs = (first.groupBy("b").count().where(F.col("count") > popular).select("b")
            .join(second.groupBy("b").count().where(F.col("count") > popular).select("b"), "b").checkpoint())
    scores = (first.join(hubs, "b", "left_anti").join(second, "b").where(F.col("a") != F.col("c"))
              .groupBy("a", "c").agg(F.count(F.lit(1)).alias("score")))
    if not hubs.isEmpty():
        circle_of = (first.join(hubs, "b", "left_semi").groupBy("a")
                     .agg(F.array_sort(F.collect_list("b")).alias("hubs")).checkpoint())
        circles = (circle_of.select("hubs").distinct()
                   .withColumn("circle", F.monotonically_increasing_id()).checkpoint())
        counted = (circles.select("circle", F.explode("hubs").alias("b")).join(second, "b")
                   .groupBy("circle", "c").agg(F.count(F.lit(1)).alias("far")))
        ranking = row_number_in_groups(counted, ["circle"], [F.desc("far"), F.asc("c")], out="place").checkpoint()
        member_circle = circle_of.join(circles, "hubs").select("a", "circle").checkpoint()
        enough = first.groupBy("a").agg((F.count(F.lit(1)) + k + 1).alias("enough"))
        best = (member_circle.join(enough, "a")
                .select("a", "circle", F.explode(F.sequence(F.lit(1).cast("long"), "enough")).alias("place"))
                .join(ranking, ["circle", "place"]).where(F.col("a") != F.col("c"))
                .select("a", "c", F.lit(0).cast("long").alias("score")))
        scores = (scores.unionByName(best).groupBy("a", "c").agg(F.sum("score").alias("near"))
                  .join(member_circle, "a", "left").join(ranking.drop("place"), ["circle", "c"], "left")
                  .select("a", "c", (F.col("near") + F.coalesce("far", F.lit(0))).alias("score")))
    ranked = scores.join(already, ["a", "c"], "left_anti").withColumn(
        "rank", F.row_number().over(Window.partitionBy("a").orderBy(F.desc("score"), F.asc("c"))))
    return (ranked.where(F.col("rank") <= k)
            .select(F.col("a").alias("user_id"), F.col("rank").cast("int"),
                    F.col("c").alias("candidate_id"), "score"))


def _dated_posts(posts: DataFrame) -> DataFrame:
    return posts.where(F.col("user_id").isNotNull() & F.col("timestamp").isNotNull())


def newest_per_author(posts: DataFrame, k: int) -> DataFrame:
    """Each author's ``k`` newest posts with their rank.

    The rank filter becomes a partial group limit before the shuffle, so
    even an author with a third of all posts sends at most ``k`` rows per
    input partition.
    """
    w = Window.partitionBy("user_id").orderBy(*newest_first())
    return (_dated_posts(posts).withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k))


def author_feed(posts: DataFrame, k: int = PAGE_SIZE) -> DataFrame:
    return newest_per_author(posts, k).select(
        "user_id", F.col("rank").cast("int"), F.col("id").alias("post_id"), "body", "timestamp")


def global_feed(posts: DataFrame, members: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` newest posts overall, with their authors."""
    top = (posts.where(F.col("timestamp").isNotNull())
           .orderBy(*newest_first()).limit(k)
           .withColumn("rank", F.row_number().over(Window.orderBy(*newest_first()))))
    names = members.select(F.col("id").alias("user_id"), "username")
    # The k top posts are broadcast and members streamed past them, so the
    # members table is read once and never shuffled.
    return (names.join(F.broadcast(top), "user_id", "right")
            .select(F.col("rank").cast("int"), F.col("id").alias("post_id"), "user_id",
                    "username", "body", "timestamp"))


def home_feeds(members: DataFrame, followers: DataFrame, posts: DataFrame,
               k: int = PAGE_SIZE) -> DataFrame:
    """First page of every member's home feed: own and followed posts,
    newest first, with authors.

    Only an author's ``k`` newest posts can reach any reader's first page,
    so authors are cut to those before the fan-out join; a prolific author
    then costs at most ``k`` rows per follower. Only ids and times are ranked;
    the texts are attached to the posts that remain.
    """
    readers = members.select(F.col("id").alias("reader_id")).distinct()
    # Self-edges add nothing to a feed that already holds the reader's own
    # posts; without them the union below is disjoint and needs no distinct.
    follows = (follow_edges(followers, self_edges=False)
               .select(F.col("follower_id").alias("reader_id"), F.col("followed_id").alias("author_id"))
               .join(readers, "reader_id", "left_semi"))
    sources = follows.unionByName(readers.select("reader_id", F.col("reader_id").alias("author_id")))
    recent = newest_per_author(posts, k).select(
        F.col("user_id").alias("author_id"), F.col("id").alias("post_id"), "timestamp")
    fanout = sources.join(broadcast_if_small(recent), "author_id")
    w = Window.partitionBy("reader_id").orderBy(F.desc("timestamp"), F.desc("post_id"))
    page = fanout.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    names = members.select(F.col("id").alias("author_id"), "username")
    bodies = posts.select(F.col("id").alias("post_id"), "body")
    return (page.join(bodies, "post_id").join(names, "author_id", "left")
            .select("reader_id", F.col("rank").cast("int"), "post_id", "author_id", "username",
                    "body", "timestamp"))


def unseen_posts(members: DataFrame, followers: DataFrame, posts: DataFrame) -> DataFrame:
    """(id, unseen, authors, newest) for every member: posts by followed
    accounts since the member's last visit, or all of them without one.

    Follows and posts meet on one time line per author, newest first, where
    a follow stands at its member's last visit: the running count of posts up to
    there is what the member hasn't seen. Posts are never joined to followers.
    """
    dated = _dated_posts(posts)
    made = dated.groupBy(F.col("user_id").alias("author"), F.col("timestamp").alias("at")).agg(F.count(F.lit(1)).alias("n"))
    visits = (follow_edges(followers, self_edges=False).join(members.select(F.col("id").alias("follower_id"), "last_seen"), "follower_id")
              .select(F.col("followed_id").alias("author"), F.col("last_seen").alias("at"), "follower_id"))
    line = made.unionByName(visits, allowMissingColumns=True)
    # at equal times a visit comes first, as only later posts count
    order = [F.col("at").desc_nulls_last(), F.col("follower_id").asc_nulls_last()]
    counted = running_before(line, ["author"], order, "n", "unseen").where("follower_id is not null and unseen > 0")
    newest = dated.groupBy(F.col("user_id").alias("author")).agg(F.max("timestamp").alias("newest"))
    of_member = (counted.select("author", "follower_id", "unseen").join(newest, "author")
                 .groupBy(F.col("follower_id").alias("id"))
                 .agg(F.sum("unseen").alias("unseen"), F.count(F.lit(1)).alias("authors"), F.max("newest").alias("newest")))
    return (members.select("id").join(of_member, "id", "left")
            .select("id", F.coalesce("unseen", F.lit(0)).alias("unseen"), F.coalesce("authors", F.lit(0)).alias("authors"), "newest"))


def post_reach(posts: DataFrame, followers: DataFrame, actions: DataFrame, members: DataFrame) -> DataFrame:
    """(id, user_id, reach): how many accounts followed a post's author when
    it was posted, among members and without self-follows.

    A pair's requests in time order give the moments at which it starts or
    stops following; those that change nothing drop out. An author's reach is
    the running sum of these changes, so posts are never joined to followers.
    """
    pair = ["follower_id", "followed_id"]
    start = follow_edges(followers, self_edges=False).withColumns(
        {"at": F.lit(None).cast("timestamp"), "follows": F.lit(1)})
    asked = (actions.withColumn("action", F.lower(F.trim("action")))
             .where(F.col("action").isin("follow", "unfollow") & (F.col("follower_id") != F.col("followed_id")))
             .groupBy(*pair, F.col("acted_at").alias("at"))
             .agg(F.max_by((F.col("action") == "follow").cast("int"), "action_id").alias("follows")))
    ids = members.select("id").distinct()
    states = start.unionByName(asked)
    for side in pair:
        states = states.join(ids.select(F.col("id").alias(side)), side, "left_semi")
    before = F.lag("follows", 1, 0).over(Window.partitionBy(*pair).orderBy(F.col("at").asc_nulls_first()))
    steps = (states.withColumn("step", F.col("follows") - before).where("step != 0")
             .groupBy(F.col("followed_id").alias("user_id"), "at").agg(F.sum("step").alias("step")))
    dated = _dated_posts(posts).select("id", "user_id", F.col("timestamp").alias("at"))
    # at equal times a change comes first, as it holds from that time on
    order = [F.col("at").asc_nulls_first(), F.col("id").asc_nulls_first()]
    line = running_before(steps.unionByName(dated, allowMissingColumns=True), ["user_id"], order, "step", "reach")
    return line.where("id is not null").select("id", "user_id", F.coalesce("reach", F.lit(0)).alias("reach"))


def _joined_visits(visits: DataFrame, within: list[str], gap_minutes: float) -> DataFrame:
    """Join visits of the same ``within`` that are no more than the gap apart."""
    line = Window.partitionBy(*within).orderBy("started_at", "ended_at")
    pause = F.unix_micros("started_at") - F.unix_micros(F.lag("ended_at").over(line))
    apart = F.coalesce(pause > int(gap_minutes * 60_000_000), F.lit(True))
    return (visits.withColumn("apart", apart).withColumn("visit", F.count_if("apart").over(line))
            .groupBy(*within, "visit").agg(F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"),
                                           F.sum("actions").alias("actions")).drop("visit"))


def member_visits(members: DataFrame, posts: DataFrame, follow_actions: DataFrame, registrations: DataFrame,
                  gap_minutes: float = 30) -> DataFrame:
    """(user_id, started_at, ended_at, actions): a member's actions, each no
    more than the gap after the one before, as one visit.

    Visits are built within each hour first and then joined across hours, so
    that even the busiest account's actions are spread over many tasks.
    """
    actions = (posts.select("user_id", F.col("timestamp").alias("at"))
               .unionByName(follow_actions.dropDuplicates(["action_id"]).select(
                   F.col("follower_id").alias("user_id"), F.col("acted_at").alias("at")))
               .unionByName(registrations.dropDuplicates(["request_id"]).select(
                   "user_id", F.col("submitted_at").alias("at")))
               .where(F.col("user_id").isNotNull() & F.col("at").isNotNull())
               .groupBy("user_id", "at").agg(F.count(F.lit(1)).alias("actions")))
    single = actions.select("user_id", utc_hour("at").alias("hour"), F.col("at").alias("started_at"),
                            F.col("at").alias("ended_at"), "actions")
    hourly = _joined_visits(single, ["user_id", "hour"], gap_minutes).drop("hour")
    known = members.select(F.col("id").alias("user_id")).distinct()
    return _joined_visits(hourly.join(known, "user_id", "left_semi"), ["user_id"], gap_minutes)


def paginate_author_posts(posts: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Page, slot and neighbour flags of every post in its author's timeline."""
    dated = _dated_posts(posts).select("id", "user_id", "timestamp")
    numbered = row_number_in_groups(
        dated, ["user_id"], [F.desc("timestamp"), F.desc("id")], out="n", total="_total")
    page = F.ceil(F.col("n") / F.lit(page_size))
    return numbered.select(
        F.col("id").alias("post_id"), "user_id", page.cast("int").alias("page"),
        (F.col("n") - F.lit(page_size) * (page - 1)).cast("int").alias("slot"),
        (page > 1).alias("has_prev"), (F.col("_total") > page_size).alias("has_next"))


def last_activity(members: DataFrame, posts: DataFrame, follow_actions: DataFrame,
                  registrations: DataFrame) -> DataFrame:
    """Latest of last_seen, posts, follow actions and form submissions."""
    acts = (members.select("id", F.col("last_seen").alias("ts"))
            .unionByName(posts.select(F.col("user_id").alias("id"), F.col("timestamp").alias("ts")))
            .unionByName(follow_actions.select(F.col("follower_id").alias("id"),
                                               F.col("acted_at").alias("ts")))
            .unionByName(registrations.select(F.col("user_id").alias("id"),
                                              F.col("submitted_at").alias("ts"))))
    latest = acts.where(F.col("id").isNotNull()).groupBy("id").agg(F.max("ts").alias("last_seen"))
    return members.select("id").join(latest, "id", "left")


def concat_daily_posts(posts: DataFrame) -> DataFrame:
    """Per author and UTC day, bodies joined by spaces in time order (then
    id); null bodies are skipped, empty ones kept.

    Bodies are gathered with ``ordered_lists`` on a numeric time-then-id
    key, so a prolific author's day is sorted in many tasks first."""
    dated = (_dated_posts(posts).withColumn("day", utc_date("timestamp"))
             # (time, id) as one exact number: any bigint id fits below 2^64.
             .withColumn("_o", F.unix_micros("timestamp").cast("decimal(38,0)")
                         * F.lit(Decimal(1 << 64))
                         + F.col("id").cast("decimal(38,0)") + F.lit(Decimal(1 << 63)))
             .withColumn("_b", F.when(F.col("body").isNotNull(), F.array("body"))
                         .otherwise(F.array().cast("array<string>"))))
    counts = dated.groupBy("user_id", "day").agg(F.count(F.lit(1)).alias("n_posts"))
    lists = ordered_lists(dated, ["user_id", "day"], "_o", "_b", "_bodies")
    return (lists.join(counts, ["user_id", "day"])
            .select("user_id", "day", F.array_join("_bodies", " ").alias("text"), "n_posts"))


def post_word_cells(posts: DataFrame, family: str = "words") -> DataFrame:
    """Wide-column cells: row key ``post-<id>``, one ``word<i>`` per word."""
    pieces = F.filter(F.split(F.col("body"), " ", -1), lambda w: w != "")
    return (posts.where(F.col("body").isNotNull())
            .select("id", F.posexplode(pieces).alias("i", "value"))
            .select(F.concat(F.lit("post-"), F.col("id").cast("string")).alias("row_key"),
                    F.lit(family).alias("family"),
                    F.concat(F.lit("word"), F.col("i").cast("string")).alias("qualifier"),
                    "value"))
