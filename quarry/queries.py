"""Named queries: one function per query, taking ``(spark, data_dir)``.

``data_dir`` is a staged dump: a folder holding ``<table>.parquet`` for the tables users,
badges, posts, comments, tags, post_tags, post_history and dump_lines (the raw dump files as
``file, line_no, line`` rows). Each function reads the tables it needs and returns a DataFrame.
Jobs that must leave files behind (ingests, exports, streams, models) write them into a new
folder below the session's ``spark.checkpoint.dir`` and return a DataFrame over what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.operators.latest import upsert_latest
from quarry.operators.sessions import commenter_sessions as _commenter_sessions
from quarry.streaming import jobs as streams
from quarry.streaming import notifications
from quarry.plans import (
    activity,
    approx,
    audits,
    badges,
    changes,
    comments,
    forecast,
    graphs,
    models,
    history,
    ingest,
    links,
    posts,
    reports,
    script_inputs,
    search,
    snapshot,
    tags,
    threads,
    users,
    votes,
)
from quarry.session import new_output_dir
from quarry.sinks import write_parquet
from quarry.sources.tables import read_table, table_path
from quarry.sources.xml_dump import XML_FILES


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


# ---- XML and CSV dump jobs -------------------------------------------------------------------


def _ingest(spark: SparkSession, data_dir: str, entity: str) -> DataFrame:
    out = new_output_dir(spark, f"{entity}_dump_ingest")
    return ingest.ingest_xml(spark, _t(spark, data_dir, "dump_lines"), entity, out).table


def users_dump_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users XML dump lines -> typed users table (rejects staged beside it)."""
    return _ingest(spark, data_dir, "users")


def badges_dump_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Badges XML dump lines -> typed badges table (rejects staged beside it)."""
    return _ingest(spark, data_dir, "badges")


def posts_dump_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts XML dump lines -> typed 22-column posts table (rejects staged beside it)."""
    return _ingest(spark, data_dir, "posts")


def comments_dump_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comments XML dump lines -> typed comments table (rejects staged beside it)."""
    return _ingest(spark, data_dir, "comments")


def posts_dump_to_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts XML dump -> headerless CSV records, every present value quoted."""
    out = new_output_dir(spark, "posts_dump_to_csv")
    return ingest.posts_dump_to_csv(spark, _t(spark, data_dir, "dump_lines"), out)


def medal_table_from_dumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50-user medal table straight from the users and badges XML dumps."""
    out = new_output_dir(spark, "medal_table_from_dumps")
    return ingest.medal_table_from_dumps(spark, _t(spark, data_dir, "dump_lines"), out)


def user_badge_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest users and badges dumps and write the eight user/badge reports as CSV."""
    out = new_output_dir(spark, "user_badge_reports")
    return reports.user_badge_reports(spark, _t(spark, data_dir, "dump_lines"), out)


def post_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the posts dump once and write its nine reports as CSV."""
    out = new_output_dir(spark, "post_reports")
    return reports.post_reports(spark, _t(spark, data_dir, "dump_lines"), out)


def comment_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the comments dump and question extract and write the three comment reports."""
    out = new_output_dir(spark, "comment_reports")
    return reports.comment_reports(spark, _t(spark, data_dir, "dump_lines"), out)


def top_tags_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tags CSV dump -> the 50 tags with the highest stored count."""
    return ingest.top_tags_job(_t(spark, data_dir, "dump_lines"))


def tag_activity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tags, post-tags and history CSV dumps -> dated events per tag, stored as TSV."""
    out = new_output_dir(spark, "tag_activity_job")
    return ingest.tag_activity_job(_t(spark, data_dir, "dump_lines"), out)


def top_commenters_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comments CSV dump -> the 30 most active commenters, stored as TSV."""
    out = new_output_dir(spark, "top_commenters_job")
    return ingest.top_commenters_job(_t(spark, data_dir, "dump_lines"), out)


def age_bands_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users CSV dump -> users per age band, one TSV folder per band."""
    out = new_output_dir(spark, "age_bands_job")
    return ingest.age_bands_job(_t(spark, data_dir, "dump_lines"), out)


def csv_line_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every field of every CSV dump record, by file, first line and position."""
    return ingest.csv_line_parse(_t(spark, data_dir, "dump_lines"))


def question_extract_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The question extract CSV (with header) as typed rows."""
    return ingest.question_extract_scan(_t(spark, data_dir, "dump_lines"))


def report_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The top-reputation report written as one CSV file, returned line by line."""
    out = new_output_dir(spark, "report_csv_export")
    return reports.report_csv_export(spark, _t(spark, data_dir, "users"), out)


def posts_json_lines_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The posts table saved as JSON lines, returned as the written objects."""
    out = new_output_dir(spark, "posts_json_lines_export")
    return reports.posts_json_lines_export(spark, _t(spark, data_dir, "posts"), out)


# ---- users and badges ------------------------------------------------------------------------


def users_top_viewed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 users whose profiles were viewed most."""
    return users.users_top_viewed(_t(spark, data_dir, "users"))


def users_top_reputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 users with the highest reputation, with their location."""
    return users.users_top_reputation(_t(spark, data_dir, "users"))


def users_most_positive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users with more than 10,000 up-votes, by up-votes minus down-votes (top 100)."""
    return users.users_most_positive(_t(spark, data_dir, "users"))


def users_created_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts created per calendar year."""
    return users.users_created_per_year(_t(spark, data_dir, "users"))


def users_inactivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users last seen before 1 December of each of the nine years before 2017."""
    return users.users_inactivity(_t(spark, data_dir, "users"))


def users_age_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users in the four age bands."""
    return users.users_age_bands(_t(spark, data_dir, "users"))


def user_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sign-up year: accounts still active in the last year before the dump."""
    return users.user_cohort_retention(_t(spark, data_dir, "users"))


def badges_most_awarded(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 badge names awarded most often."""
    return badges.badges_most_awarded(_t(spark, data_dir, "badges"))


def users_medal_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 users with the most badges, split into gold, silver and bronze."""
    return badges.users_medal_table(_t(spark, data_dir, "users"), _t(spark, data_dir, "badges"))


def users_distinct_badges(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 user ids holding the most different badge names."""
    return badges.users_distinct_badges(_t(spark, data_dir, "badges"))


def badge_awards_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct badge awards per calendar month and class."""
    return badges.badge_awards_per_month(_t(spark, data_dir, "badges"))


def first_badge_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user with a badge: the first award and the whole days since sign-up."""
    return badges.first_badge_delay(_t(spark, data_dir, "users"), _t(spark, data_dir, "badges"))


# ---- posts -----------------------------------------------------------------------------------


def posts_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of post rows of every type."""
    return posts.posts_count(_t(spark, data_dir, "posts"))


def posts_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of question rows and of answer rows."""
    return posts.posts_type_counts(_t(spark, data_dir, "posts"))


def questions_unanswered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Question rows whose stored answer count is 0."""
    return posts.questions_unanswered(_t(spark, data_dir, "posts"))


def posts_top_tag_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 30 most frequent whole tag strings, the untagged group included."""
    return posts.posts_top_tag_sets(_t(spark, data_dir, "posts"))


def posts_rare_tag_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 30 least frequent whole tag strings."""
    return posts.posts_rare_tag_sets(_t(spark, data_dir, "posts"))


def questions_closed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Question rows with a closed date."""
    return posts.questions_closed(_t(spark, data_dir, "posts"))


def posts_stale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts last active before 1 December 2014."""
    return posts.posts_stale(_t(spark, data_dir, "posts"))


def unanswered_favorites_by_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Favorites of unanswered posts per topic keyword (substring match)."""
    return posts.unanswered_favorites_by_topic(_t(spark, data_dir, "posts"))


def unanswered_favorites_exact_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Favorites of unanswered posts per topic keyword (whole-tag match)."""
    return posts.unanswered_favorites_by_topic(_t(spark, data_dir, "posts"), exact=True)


def posts_top_viewed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten post rows with the most views."""
    return posts.posts_top_viewed(_t(spark, data_dir, "posts"))


def posts_top_single_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 30 most used individual tags."""
    return posts.posts_top_single_tags(_t(spark, data_dir, "posts"))


def tag_questions_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct questions per tag and year of asking."""
    return posts.tag_questions_per_year(_t(spark, data_dir, "posts"))


def tag_cooccurrence_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Questions per pair of tags used together."""
    return posts.tag_cooccurrence_pairs(_t(spark, data_dir, "posts"))


def question_first_answer_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per answered question: its first answer and the whole seconds it took."""
    return posts.question_first_answer_delay(_t(spark, data_dir, "posts"))


def tag_question_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per tag: questions, unanswered, closed and with an accepted answer."""
    return posts.tag_question_health(_t(spark, data_dir, "posts"))


def answer_count_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Questions whose stored answer count differs from their answer rows."""
    return posts.answer_count_reconciliation(_t(spark, data_dir, "posts"))


def posts_latest_version(
    spark: SparkSession, data_dir: str, current: str | None = None
) -> DataFrame:
    """Upsert every post version into the table at ``current``; returns the table it becomes.

    The new table is written to a folder of its own, and ``current`` stays readable. Without it,
    the posts themselves make the first one.
    """
    out = new_output_dir(spark, "posts_latest_version")
    return upsert_latest(spark, current, _t(spark, data_dir, "posts"), out)


# ---- comments --------------------------------------------------------------------------------


def comments_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of comment rows."""
    return comments.comments_count(_t(spark, data_dir, "comments"))


def posts_most_commented(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 30 posts with the most comment rows."""
    return comments.posts_most_commented(_t(spark, data_dir, "comments"))


def question_top_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 highest-scored distinct comments on questions, with the title."""
    return comments.question_top_comments(
        _t(spark, data_dir, "comments"), _t(spark, data_dir, "posts")
    )


def question_best_comment_each(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best comment of each question, then the 20 best of those."""
    return comments.question_best_comment_each(
        _t(spark, data_dir, "comments"), _t(spark, data_dir, "posts")
    )


def users_top_commenters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 30 users who wrote the most comments."""
    return comments.users_top_commenters(_t(spark, data_dir, "comments"))


def comment_count_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts whose stored comment count differs from their comment rows."""
    return comments.comment_count_reconciliation(
        _t(spark, data_dir, "posts"), _t(spark, data_dir, "comments")
    )


# ---- tags and history ------------------------------------------------------------------------


def tags_most_used(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 tags with the highest stored usage count."""
    return tags.tags_most_used(_t(spark, data_dir, "tags"))


def tags_by_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per tag, dated revision events of the posts carrying it."""
    return tags.tags_by_activity(
        _t(spark, data_dir, "tags"), _t(spark, data_dir, "post_tags"),
        _t(spark, data_dir, "post_history"),
    )


def tags_by_activity_since(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per tag, revision events since 1 December 2014 of the posts carrying it."""
    return tags.tags_by_activity(
        _t(spark, data_dir, "tags"), _t(spark, data_dir, "post_tags"),
        _t(spark, data_dir, "post_history"), since="2014-12-01",
    )


def tags_recent_question_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per tag, distinct questions asked since 1 December 2014."""
    return tags.tags_recent_question_counts(
        _t(spark, data_dir, "tags"), _t(spark, data_dir, "post_tags"), _t(spark, data_dir, "posts")
    )


def tag_count_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per tag: stored usage count against distinct linked posts."""
    return tags.tag_count_reconciliation(_t(spark, data_dir, "tags"), _t(spark, data_dir, "post_tags"))


def post_history_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the de-duplicated revision history; returns the written table."""
    out = new_output_dir(spark, "post_history_dedup")
    write_parquet(history.post_history_dedup(_t(spark, data_dir, "post_history")), out)
    return spark.read.parquet(out)


def post_edit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per edited post: edits, editors and the last edit time."""
    return history.post_edit_counts(_t(spark, data_dir, "post_history"))


def editor_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per editing user: edits and posts edited."""
    return history.editor_activity(_t(spark, data_dir, "post_history"))


def answerer_acceptance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per answering user: answers written and how many were accepted."""
    return posts.answerer_acceptance(_t(spark, data_dir, "posts"))


def question_funnel_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year of asking: questions answered, accepted and closed."""
    return posts.question_funnel_per_year(_t(spark, data_dir, "posts"))


def post_history_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revision events per history type and year, with the community's share."""
    return history.post_history_type_counts(_t(spark, data_dir, "post_history"))


def user_reputation_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users and answers per decade of reputation."""
    return users.user_reputation_bands(_t(spark, data_dir, "users"), _t(spark, data_dir, "posts"))


def tag_answer_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per tag: answered questions and how fast the first answer came."""
    return posts.tag_answer_latency(_t(spark, data_dir, "posts"))


# ---- audits ----------------------------------------------------------------------------------


def _all_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {name: _t(spark, data_dir, name) for name in audits.DUMP_TABLES}


def orphan_reference_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and values of each reference pointing at nothing."""
    return audits.orphan_reference_audit(_all_tables(spark, data_dir))


def duplicate_row_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, distinct rows and repeated rows of every dump table."""
    return audits.duplicate_row_audit(_all_tables(spark, data_dir))


def user_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: questions, answers, comments, badges and edits."""
    t = _all_tables(spark, data_dir)
    return audits.user_activity_summary(
        t["users"], t["posts"], t["comments"], t["badges"], t["post_history"]
    )


# ---- derived tables --------------------------------------------------------------------------


def clean_snapshot_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a consistent snapshot of all nine tables; returns what each kept and lost."""
    out = new_output_dir(spark, "clean_snapshot_build")
    tables = {name: _t(spark, data_dir, name) for name in snapshot.REQUIRED}
    return snapshot.build_snapshot(spark, tables, out)


def question_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every question with its answers and comments as one document; returns them."""
    out = new_output_dir(spark, "question_threads")
    write_parquet(
        threads.question_threads(_t(spark, data_dir, "posts"), _t(spark, data_dir, "comments")), out
    )
    return spark.read.parquet(out)


def question_search_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the word index over all questions; returns its rows."""
    out = new_output_dir(spark, "question_search_index")
    search.write_index(search.question_words(_t(spark, data_dir, "posts")), out)
    return search.read_index(spark, out)


def posts_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all posts as they stood on 1 December 2016; returns the table."""
    out = new_output_dir(spark, "posts_as_of")
    write_parquet(history.posts_as_of(_t(spark, data_dir, "post_history"), "2016-12-01"), out)
    return spark.read.parquet(out)


def site_activity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sign-ups, posts, comments and active users per day, month, year and in total."""
    return activity.site_activity_report(
        _t(spark, data_dir, "users"), _t(spark, data_dir, "posts"), _t(spark, data_dir, "comments")
    )


def tag_top_answerers(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each tag, the 20 users whose answers earned the highest total score."""
    return tags.tag_top_answerers(
        _t(spark, data_dir, "posts"), _t(spark, data_dir, "post_tags"), _t(spark, data_dir, "tags")
    )


def script_inputs_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the CSV inputs of the tag, comment and age jobs; returns the question-tag links."""
    out = new_output_dir(spark, "script_inputs_build")
    return script_inputs.build_script_inputs(spark, _t(spark, data_dir, "dump_lines"), out)


def changes_since_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users, badges, posts and comments added, removed or changed since the XML dump was made."""
    out, lines = new_output_dir(spark, "changes_since_dump"), _t(spark, data_dir, "dump_lines")
    for table in XML_FILES:
        ingest.ingest_xml(spark, lines, table, f"{out}/ingest/{table}")
        older = spark.read.parquet(f"{out}/ingest/{table}").where("status = 'good'")
        found = changes.record_changes(older, _t(spark, data_dir, table), table)
        write_parquet(found, f"{out}/changes/table_name={table}")
    return spark.read.parquet(f"{out}/changes").select(
        "table_name", "id", "change", "changed_columns"
    )


def dump_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values, different values and ranges of every column of all nine tables."""
    return audits.dump_column_profile({name: _t(spark, data_dir, name) for name in snapshot.REQUIRED})


# ---- votes and links -------------------------------------------------------------------------


def tag_votes_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up-votes and down-votes per day, for the whole site and for each tag."""
    return votes.tag_votes_daily(
        _t(spark, data_dir, "votes"), _t(spark, data_dir, "post_tags"), _t(spark, data_dir, "tags")
    )


def reputation_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points that each user's posts earned per day, and the running total."""
    return votes.reputation_ledger(_t(spark, data_dir, "votes"), _t(spark, data_dir, "posts"))


def tag_linked_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per tag: questions marked as duplicates, and questions related to others."""
    return links.tag_linked_questions(
        _t(spark, data_dir, "post_links"), _t(spark, data_dir, "post_tags"), _t(spark, data_dir, "tags")
    )


def duplicate_question_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write which question belongs to which group of duplicates; returns the groups."""
    out = new_output_dir(spark, "duplicate_question_groups")
    write_parquet(links.duplicate_members(_t(spark, data_dir, "post_links")), out)
    return links.duplicate_question_groups(spark.read.parquet(out), _t(spark, data_dir, "posts"))


# ---- streams and sessions --------------------------------------------------------------------
#
# A stream keeps its progress and results in ``state_dir``. Given the folder of an earlier run, it
# goes on where that one stopped; without one, it starts anew in a folder of its own.


def comments_stream_post_counts(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Stream the comments table through running per-post counts; returns the final counts."""
    out = state_dir or new_output_dir(spark, "comments_stream_post_counts")
    return streams.comments_stream_post_counts(spark, data_dir, out, "comments.parquet")


def questions_stream_daily(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Stream the posts table through daily question counts; returns the final counts."""
    out = state_dir or new_output_dir(spark, "questions_stream_daily")
    return streams.questions_stream_daily(spark, data_dir, out, "posts.parquet")


def badges_stream_daily_class(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Stream the badges table through daily per-class award counts; returns the final counts."""
    out = state_dir or new_output_dir(spark, "badges_stream_daily_class")
    return streams.badges_stream_daily_class(spark, data_dir, out, "badges.parquet")


def post_history_stream_dedup(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Stream revision events into a table holding each event id once; returns the table."""
    out = state_dir or new_output_dir(spark, "post_history_stream_dedup")
    return streams.post_history_stream_dedup(spark, data_dir, out, "post_history.parquet")


def posts_stream_ingest_restart(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Stream the posts XML dump lines into a typed table (rejects beside it); returns the table."""
    out = state_dir or new_output_dir(spark, "posts_stream_ingest_restart")
    table, _ = streams.posts_stream_ingest(spark, data_dir, out, "dump_lines.parquet")
    return table


def commenter_sessions_stream(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Stream the comments table through per-day session state; returns the current sessions."""
    out = state_dir or new_output_dir(spark, "commenter_sessions_stream")
    return streams.commenter_sessions_stream(spark, data_dir, out, "comments.parquet")


def comment_notifications_stream(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Stream comments and posts, notifying post owners of comments by others; returns them all."""
    out = state_dir or new_output_dir(spark, "comment_notifications_stream")
    return notifications.comment_notifications_stream(
        spark, table_path(data_dir, "comments"), table_path(data_dir, "posts"), out
    )


def commenter_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commenting sessions split by more than 30 minutes of silence."""
    return _commenter_sessions(_t(spark, data_dir, "comments"))


# ---- estimates and graphs --------------------------------------------------------------------


def approx_distinct_commenters_per_post(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct commenters per post."""
    return approx.approx_distinct_commenters_per_post(_t(spark, data_dir, "comments"))


def approx_score_quantiles_by_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of question score per tag."""
    return approx.approx_score_quantiles_by_tag(_t(spark, data_dir, "posts"))


def approx_distinct_active_users_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct active users per calendar year."""
    return approx.approx_distinct_active_users_per_year(
        _t(spark, data_dir, "posts"), _t(spark, data_dir, "comments")
    )


def approx_top_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 most frequent individual tags, counted in one pass."""
    return approx.approx_top_tags(_t(spark, data_dir, "posts"))


def user_interaction_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank of users in the graph of who comments on whose posts."""
    return graphs.user_interaction_rank(_t(spark, data_dir, "comments"), _t(spark, data_dir, "posts"))


def tag_graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clusters of tags connected by use on the same question."""
    return graphs.tag_graph_components(_t(spark, data_dir, "posts"))


# ---- models ----------------------------------------------------------------------------------


def question_closure_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a closure classifier; score the held-out questions (id divisible by 5)."""
    out = new_output_dir(spark, "question_closure_model")
    return models.question_closure_model(
        _t(spark, data_dir, "posts"), _t(spark, data_dir, "post_tags"),
        _t(spark, data_dir, "comments"), _t(spark, data_dir, "users"), f"{out}/model",
    )


def tag_suggestion_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn word-tag weights and suggest tags for every question, each by a model that never saw it."""
    out = new_output_dir(spark, "tag_suggestion_model")
    return models.tag_suggestion_model(_t(spark, data_dir, "posts"), f"{out}/model")


def accepted_answer_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a model of accepted answers; score those to held-out questions."""
    out = new_output_dir(spark, "accepted_answer_model")
    return models.accepted_answer_model(
        _t(spark, data_dir, "posts"), _t(spark, data_dir, "comments"), _t(spark, data_dir, "users"),
        f"{out}/model",
    )


def tag_question_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a forecast of monthly questions per tag; the year from December 2016 on."""
    out = new_output_dir(spark, "tag_question_forecast")
    return forecast.tag_question_forecast(
        _t(spark, data_dir, "posts"), _t(spark, data_dir, "post_tags"), _t(spark, data_dir, "tags"),
        f"{out}/model",
    )


# Every query defined in this module, by name.
__all__ = sorted(
    name
    for name, value in dict(globals()).items()
    if callable(value) and getattr(value, "__module__", None) == __name__ and not name.startswith("_")
)
