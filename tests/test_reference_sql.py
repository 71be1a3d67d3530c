"""Each analysis against its reference SQL, run by DuckDB over the same staged tables."""

from __future__ import annotations

import pytest

from quarry import queries as q
from quarry.plans import activity, audits, badges, comments, history, links, posts, search, tags
from quarry.plans import users, votes
from quarry.streaming import notifications
from tests.conftest import available_dumps, data_dir, duck, normalise, rows_of, sort_key

# (query function, reference SQL, whether row order is part of the result)
CASES = {
    "users_top_viewed": (q.users_top_viewed, users.USERS_TOP_VIEWED_SQL, True),
    "users_top_reputation": (q.users_top_reputation, users.USERS_TOP_REPUTATION_SQL, True),
    "users_most_positive": (q.users_most_positive, users.USERS_MOST_POSITIVE_SQL, True),
    "users_created_per_year": (q.users_created_per_year, users.USERS_CREATED_PER_YEAR_SQL, True),
    "users_inactivity": (q.users_inactivity, users.USERS_INACTIVITY_SQL, True),
    "users_age_bands": (q.users_age_bands, users.USERS_AGE_BANDS_SQL, False),
    "user_cohort_retention": (q.user_cohort_retention, users.USER_COHORT_RETENTION_SQL, False),
    "badges_most_awarded": (q.badges_most_awarded, badges.BADGES_MOST_AWARDED_SQL, True),
    "users_medal_table": (q.users_medal_table, badges.USERS_MEDAL_TABLE_SQL, True),
    "users_distinct_badges": (q.users_distinct_badges, badges.USERS_DISTINCT_BADGES_SQL, True),
    "badge_awards_per_month": (q.badge_awards_per_month, badges.BADGE_AWARDS_PER_MONTH_SQL, False),
    "first_badge_delay": (q.first_badge_delay, badges.FIRST_BADGE_DELAY_SQL, False),
    "posts_count": (q.posts_count, posts.POSTS_COUNT_SQL, False),
    "posts_type_counts": (q.posts_type_counts, posts.POSTS_TYPE_COUNTS_SQL, False),
    "questions_unanswered": (q.questions_unanswered, posts.QUESTIONS_UNANSWERED_SQL, False),
    "posts_top_tag_sets": (q.posts_top_tag_sets, posts.POSTS_TOP_TAG_SETS_SQL, True),
    "posts_rare_tag_sets": (q.posts_rare_tag_sets, posts.POSTS_RARE_TAG_SETS_SQL, True),
    "questions_closed": (q.questions_closed, posts.QUESTIONS_CLOSED_SQL, False),
    "posts_stale": (q.posts_stale, posts.POSTS_STALE_SQL, False),
    "unanswered_favorites_by_topic": (
        q.unanswered_favorites_by_topic, posts.UNANSWERED_FAVORITES_BY_TOPIC_SQL, False),
    "unanswered_favorites_exact_tags": (
        q.unanswered_favorites_exact_tags, posts.UNANSWERED_FAVORITES_EXACT_TAGS_SQL, False),
    "posts_top_viewed": (q.posts_top_viewed, posts.POSTS_TOP_VIEWED_SQL, True),
    "posts_top_single_tags": (q.posts_top_single_tags, posts.POSTS_TOP_SINGLE_TAGS_SQL, True),
    "tag_questions_per_year": (q.tag_questions_per_year, posts.TAG_QUESTIONS_PER_YEAR_SQL, False),
    "tag_cooccurrence_pairs": (q.tag_cooccurrence_pairs, posts.TAG_COOCCURRENCE_PAIRS_SQL, False),
    "question_first_answer_delay": (
        q.question_first_answer_delay, posts.QUESTION_FIRST_ANSWER_DELAY_SQL, False),
    "tag_question_health": (q.tag_question_health, posts.TAG_QUESTION_HEALTH_SQL, False),
    "answer_count_reconciliation": (
        q.answer_count_reconciliation, posts.ANSWER_COUNT_RECONCILIATION_SQL, False),
    "comments_count": (q.comments_count, comments.COMMENTS_COUNT_SQL, False),
    "posts_most_commented": (q.posts_most_commented, comments.POSTS_MOST_COMMENTED_SQL, True),
    "question_top_comments": (q.question_top_comments, comments.QUESTION_TOP_COMMENTS_SQL, True),
    "question_best_comment_each": (
        q.question_best_comment_each, comments.QUESTION_BEST_COMMENT_EACH_SQL, True),
    "users_top_commenters": (q.users_top_commenters, comments.USERS_TOP_COMMENTERS_SQL, True),
    "comment_count_reconciliation": (
        q.comment_count_reconciliation, comments.COMMENT_COUNT_RECONCILIATION_SQL, False),
    "tags_most_used": (q.tags_most_used, tags.TAGS_MOST_USED_SQL, True),
    "tags_by_activity": (q.tags_by_activity, tags.TAGS_BY_ACTIVITY_SQL, True),
    "tags_by_activity_since": (q.tags_by_activity_since, tags.TAGS_BY_ACTIVITY_SINCE_SQL, True),
    "tags_recent_question_counts": (
        q.tags_recent_question_counts, tags.TAGS_RECENT_QUESTION_COUNTS_SQL, False),
    "tag_count_reconciliation": (
        q.tag_count_reconciliation, tags.TAG_COUNT_RECONCILIATION_SQL, False),
    "post_history_dedup": (q.post_history_dedup, history.POST_HISTORY_DEDUP_SQL, False),
    "post_edit_counts": (q.post_edit_counts, history.POST_EDIT_COUNTS_SQL, False),
    "editor_activity": (q.editor_activity, history.EDITOR_ACTIVITY_SQL, False),
    "orphan_reference_audit": (q.orphan_reference_audit, audits.ORPHAN_REFERENCE_AUDIT_SQL, False),
    "duplicate_row_audit": (q.duplicate_row_audit, audits.DUPLICATE_ROW_AUDIT_SQL, False),
    "user_activity_summary": (q.user_activity_summary, audits.USER_ACTIVITY_SUMMARY_SQL, False),
    "post_history_type_counts": (
        q.post_history_type_counts, history.POST_HISTORY_TYPE_COUNTS_SQL, False),
    "user_reputation_bands": (q.user_reputation_bands, users.USER_REPUTATION_BANDS_SQL, True),
    "answerer_acceptance": (q.answerer_acceptance, posts.ANSWERER_ACCEPTANCE_SQL, False),
    "question_funnel_per_year": (q.question_funnel_per_year, posts.QUESTION_FUNNEL_PER_YEAR_SQL, True),
    "comment_notifications_stream": (
        q.comment_notifications_stream, notifications.COMMENT_NOTIFICATIONS_SQL, False),
    "tag_votes_daily": (q.tag_votes_daily, votes.TAG_VOTES_DAILY_SQL, False),
    "reputation_ledger": (q.reputation_ledger, votes.REPUTATION_LEDGER_SQL, False),
    "tag_linked_questions": (q.tag_linked_questions, links.TAG_LINKED_QUESTIONS_SQL, False),
    "question_search_index": (q.question_search_index, search.QUESTION_WORDS_SQL, False),
    "posts_as_of": (q.posts_as_of, history.POSTS_AS_OF_SQL, False),
    "site_activity_report": (q.site_activity_report, activity.SITE_ACTIVITY_REPORT_SQL, False),
    "tag_top_answerers": (q.tag_top_answerers, tags.TAG_TOP_ANSWERERS_SQL, False),
}

DUMPS = available_dumps("sf0.01", "odd")


@pytest.mark.parametrize("dump", DUMPS)
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, dump):
    query, sql, ordered = CASES[name]
    result = query(spark, data_dir(dump))
    expected = [tuple(normalise(v) for v in row) for row in duck(dump).execute(sql).fetchall()]
    got = rows_of(result)
    assert len(result.columns) == len(expected[0]) if expected else True
    if not ordered:
        got, expected = sorted(got, key=sort_key), sorted(expected, key=sort_key)
    assert got == expected
