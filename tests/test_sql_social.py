"""App-table jobs agree with their expected-result SQL, on regular and odd rows."""

import pytest

from chirpflow.plans import social as s
from tests.sqlcheck import assert_same

CASES = [
    (s.follow_counts, s.FOLLOW_COUNTS_SQL),
    (s.follow_lists, s.FOLLOW_LISTS_SQL),
    (s.is_following, s.IS_FOLLOWING_SQL),
    (s.mutual_follows, s.MUTUAL_FOLLOWS_SQL),
    (s.follow_suggestions, s.FOLLOW_SUGGESTIONS_SQL),
    (s.home_feeds, s.HOME_FEEDS_SQL),
    (s.global_feed, s.GLOBAL_FEED_SQL),
    (s.author_feed, s.AUTHOR_FEED_SQL),
    (s.paginate_author_posts, s.PAGINATE_AUTHOR_POSTS_SQL),
    (s.last_activity, s.LAST_ACTIVITY_SQL),
    (s.avatar_urls, s.AVATAR_URLS_SQL),
    (s.post_age, s.POST_AGE_SQL),
    (s.foreign_language_posts, s.FOREIGN_LANGUAGE_POSTS_SQL),
    (s.first_rows, s.FIRST_ROWS_SQL),
    (s.lookup_members, s.LOOKUP_MEMBERS_SQL),
    (s.concat_daily_posts, s.CONCAT_DAILY_POSTS_SQL),
    (s.post_word_cells, s.POST_WORD_CELLS_SQL),
    (s.post_word_columns, s.POST_WORD_COLUMNS_SQL),
    (s.apply_post_changes, s.APPLY_POST_CHANGES_SQL),
    (s.validate_registrations, s.VALIDATE_REGISTRATIONS_SQL),
    (s.apply_follow_actions, s.APPLY_FOLLOW_ACTIONS_SQL),
    (s.edit_profiles, s.EDIT_PROFILES_SQL),
    (s.register_members, s.REGISTER_MEMBERS_SQL),
    (s.hourly_active_members, s.HOURLY_ACTIVE_MEMBERS_SQL),
    (s.post_history, s.POST_HISTORY_SQL),
    (s.unseen_feed_posts, s.UNSEEN_FEED_POSTS_SQL),
    (s.member_visits, s.MEMBER_VISITS_SQL),
    (s.post_reach, s.POST_REACH_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_matches_sql(spark, request, job, sql, which):
    base = request.getfixturevalue(which)
    assert_same(job(spark, base), base, sql)


@pytest.mark.parametrize("job,sql", [(s.post_age, s.POST_AGE_SQL), (s.concat_daily_posts, s.CONCAT_DAILY_POSTS_SQL),
                                     (s.hourly_active_members, s.HOURLY_ACTIVE_MEMBERS_SQL)],
                         ids=lambda x: getattr(x, "__name__", "sql"))
def test_utc_results_do_not_depend_on_session_zone(spark, mid_dir, job, sql):
    spark.conf.set("spark.sql.session.timeZone", "America/St_Johns")
    try:
        assert_same(job(spark, mid_dir), mid_dir, sql)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
