"""Entity schemas of the dump, in dump column order.

Column names are the snake_case form of the dump's CamelCase attribute names
(``LastAccessDate`` is ``last_access_date``); :func:`attribute_name` converts back.
Times carry no time zone, so the session time zone never shifts them.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

# Column lists of the dump entities, in the order the dump writes them.
USERS_DDL = (
    "id bigint, reputation bigint, creation_date timestamp_ntz, display_name string, "
    "last_access_date timestamp_ntz, website_url string, location string, about_me string, "
    "views bigint, up_votes bigint, down_votes bigint, profile_image_url string, "
    "email_hash string, age bigint, account_id bigint"
)

BADGES_DDL = (
    "id bigint, user_id bigint, name string, date timestamp_ntz, class bigint, tag_based boolean"
)

POSTS_DDL = (
    "id bigint, post_type_id bigint, accepted_answer_id bigint, parent_id bigint, "
    "creation_date timestamp_ntz, deletion_date timestamp_ntz, score bigint, view_count bigint, "
    "body string, owner_user_id bigint, owner_display_name string, last_editor_user_id bigint, "
    "last_editor_display_name string, last_edit_date timestamp_ntz, "
    "last_activity_date timestamp_ntz, title string, tags string, answer_count bigint, "
    "comment_count bigint, favorite_count bigint, closed_date timestamp_ntz, "
    "community_owned_date timestamp_ntz"
)

COMMENTS_DDL = (
    "id bigint, post_id bigint, score bigint, text string, creation_date timestamp_ntz, "
    "user_display_name string, user_id bigint"
)

TAGS_DDL = "id bigint, tag_name string, count bigint, excerpt_post_id bigint, wiki_post_id bigint"

POST_TAGS_DDL = "post_id bigint, tag_id bigint"

POST_HISTORY_DDL = (
    "id bigint, post_id bigint, post_history_type_id bigint, creation_date timestamp_ntz, "
    "revision_guid string, user_id bigint, user_display_name string, comment string, text string"
)

VOTES_DDL = "id bigint, post_id bigint, vote_type_id bigint, creation_date timestamp_ntz"

POST_LINKS_DDL = (
    "id bigint, creation_date timestamp_ntz, post_id bigint, related_post_id bigint, "
    "link_type_id bigint"
)

QUESTION_EXTRACT_DDL = (
    "id bigint, post_type_id bigint, title string, comment_count bigint, score bigint"
)

DUMP_LINES_DDL = "file string, line_no bigint, line string"

ENTITY_DDL = {
    "users": USERS_DDL,
    "badges": BADGES_DDL,
    "posts": POSTS_DDL,
    "comments": COMMENTS_DDL,
    "tags": TAGS_DDL,
    "post_tags": POST_TAGS_DDL,
    "post_history": POST_HISTORY_DDL,
    "votes": VOTES_DDL,
    "post_links": POST_LINKS_DDL,
    "dump_lines": DUMP_LINES_DDL,
}


def schema(entity: str) -> StructType:
    """The StructType of a dump entity (``users``, ``posts``, ...)."""
    return StructType.fromDDL(ENTITY_DDL[entity])


def columns(entity: str) -> list[str]:
    """Column names of a dump entity, in dump order."""
    return schema(entity).fieldNames()


def attribute_name(column: str) -> str:
    """The dump's attribute name for a snake_case column: ``post_type_id`` -> ``PostTypeId``."""
    return "".join(part[:1].upper() + part[1:] for part in column.split("_"))
