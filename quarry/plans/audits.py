"""Data-quality audits: dangling references, repeated rows, per-user activity profiles."""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from quarry.operators.stacking import stack_values

# Every reference between the dump's tables: (name, table, column, target kind).
REFERENCES = (
    ("badges.user_id", "badges", "user_id", "user"),
    ("comments.user_id", "comments", "user_id", "user"),
    ("posts.owner_user_id", "posts", "owner_user_id", "user"),
    ("post_history.user_id", "post_history", "user_id", "user"),
    ("comments.post_id", "comments", "post_id", "post"),
    ("posts.parent_id", "posts", "parent_id", "post"),
    ("posts.accepted_answer_id", "posts", "accepted_answer_id", "post"),
    ("post_tags.post_id", "post_tags", "post_id", "post"),
    ("post_history.post_id", "post_history", "post_id", "post"),
    ("post_tags.tag_id", "post_tags", "tag_id", "tag"),
)

# Where each kind of reference points.
TARGETS = (("user", "users"), ("post", "posts"), ("tag", "tags"))

DUMP_TABLES = (
    "users",
    "badges",
    "posts",
    "comments",
    "tags",
    "post_tags",
    "post_history",
    "dump_lines",
)


def orphan_reference_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """Per reference: rows and distinct values pointing at no existing row (ten rows).

    Reference values are first counted per distinct value (a hot value such as the community
    account becomes one row), then all ten references meet the three target id sets in a
    single anti-join on ``(kind, value)``.
    """
    refs = None
    for name, table, column, kind in REFERENCES:
        values = tables[table].select(
            F.lit(name).alias("reference"), F.lit(kind).alias("kind"), F.col(column).alias("value")
        ).where(F.col("value").isNotNull())
        refs = values if refs is None else refs.unionByName(values)
    per_value = refs.groupBy("reference", "kind", "value").agg(F.count(F.lit(1)).alias("rows"))
    targets = None
    for kind, table in TARGETS:
        ids = tables[table].select(F.lit(kind).alias("kind"), F.col("id").alias("value"))
        targets = ids if targets is None else targets.unionByName(ids)
    orphans = per_value.join(targets.distinct(), ["kind", "value"], "left_anti")
    rows = []
    for name, *_ in REFERENCES:
        mine = F.col("reference") == name
        rows.append((name, F.struct(
            F.coalesce(F.sum(F.when(mine, F.col("rows"))), F.lit(0)).cast("bigint").alias("r"),
            F.count_if(mine).alias("v"),
        )))
    stacked = stack_values(orphans, rows, ("reference", "counts"))
    return stacked.select(
        "reference",
        F.col("counts.r").alias("orphan_rows"),
        F.col("counts.v").alias("orphan_values"),
    )


def _orphan_sql() -> str:
    parts = []
    for name, table, column, kind in REFERENCES:
        target = dict(TARGETS)[kind]
        parts.append(
            f"SELECT '{name}' AS reference, count(*) AS orphan_rows, "
            f"count(DISTINCT {column}) AS orphan_values FROM {table} "
            f"WHERE {column} IS NOT NULL AND {column} NOT IN (SELECT id FROM {target} WHERE id IS NOT NULL)"
        )
    return "\nUNION ALL\n".join(parts)


ORPHAN_REFERENCE_AUDIT_SQL = _orphan_sql()


def duplicate_row_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """Per dump table: rows, distinct rows (NULLs equal), and rows that repeat another.

    Rows are told apart by two 64-bit hashes of all their values, so that no text is shuffled.
    """
    summaries = None
    for name in DUMP_TABLES:
        df = tables[name]
        # Hashes pass over NULLs, so which values are NULL is hashed too.
        values = [*df.columns, *[F.col(c).isNull() for c in df.columns]]
        counted = df.groupBy(
            F.xxhash64(*values).alias("h1"), F.xxhash64(F.lit(1), *values).alias("h2")
        ).agg(F.count(F.lit(1)).alias("n"))
        summary = counted.agg(
            F.lit(name).alias("table_name"),
            F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("row_count"),
            F.count(F.lit(1)).alias("distinct_rows"),
        )
        summaries = summary if summaries is None else summaries.unionByName(summary)
    return summaries.select(
        "table_name",
        "row_count",
        "distinct_rows",
        (F.col("row_count") - F.col("distinct_rows")).alias("repeated_rows"),
    )


DUPLICATE_ROW_AUDIT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, (SELECT count(*) FROM {name}) AS row_count, "
    f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {name})) AS distinct_rows, "
    f"(SELECT count(*) FROM {name}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {name})) AS repeated_rows"
    for name in DUMP_TABLES
)


def column_profile(table: DataFrame, name: str) -> DataFrame:
    """One row per column: rows, NULLs, about how many values differ, and their range.

    The range is that of values for numbers, times and booleans, as text, and that of lengths for
    texts. One pass over the table, with a fixed amount of memory per column and task.
    """
    rows = F.count("*")
    sums, columns = [rows.alias("rows")], []
    for i, field in enumerate(table.schema.fields):
        value, is_text = F.col(f"`{field.name}`"), field.dataType.typeName() == "string"
        # Sketches take in no time values or empty texts, but hashes of all types.
        hashed = F.when(value.isNotNull(), F.xxhash64(value))
        measured = F.length(value).cast("bigint") if is_text else value
        sums += [
            F.count(value).alias(f"n{i}"),
            F.hll_sketch_estimate(F.hll_sketch_agg(hashed, 14)).alias(f"d{i}"),
            F.min(measured).alias(f"low{i}"),
            F.max(measured).alias(f"high{i}"),
        ]
        low, high = (F.col(f"{side}{i}") for side in ("low", "high"))
        no_text, no_length = F.lit(None).cast("string"), F.lit(None).cast("bigint")
        columns.append(
            F.struct(
                F.lit(name).alias("table_name"),
                F.lit(field.name).alias("column_name"),
                F.col("rows").alias("row_count"),
                (F.col("rows") - F.col(f"n{i}")).alias("null_count"),
                F.col(f"d{i}").alias("distinct_count"),
                (no_text if is_text else _as_text(low, field)).alias("min_value"),
                (no_text if is_text else _as_text(high, field)).alias("max_value"),
                (low if is_text else no_length).alias("min_length"),
                (high if is_text else no_length).alias("max_length"),
            )
        )
    return table.agg(*sums).select(F.inline(F.array(*columns)))


def _as_text(value: Column, field: StructField) -> Column:
    if field.dataType.typeName() != "timestamp_ntz":
        return value.cast("string")
    # date_format would read the time in the session time zone.
    text = F.to_csv(F.struct(value), {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSS"})
    return F.when(value.isNotNull(), text)


def dump_column_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """:func:`column_profile` of every table."""
    profiles = [column_profile(table, name) for name, table in tables.items()]
    return functools.reduce(DataFrame.unionByName, profiles)


def user_activity_summary(
    users: DataFrame,
    posts: DataFrame,
    comments: DataFrame,
    badges: DataFrame,
    post_history: DataFrame,
    edit_types=(4, 5, 6, 24),
) -> DataFrame:
    """One profile per user: distinct questions, answers, comments, badges and edits.

    Each source is reduced to distinct ``(user, id)`` pairs and counted per user; the four
    per-user counts are unioned and summed in one aggregate, so users meet the activity in a
    single join instead of four.
    """
    zero = F.lit(0).cast("bigint")
    kinds = ("questions", "answers", "comments", "badges", "edits")

    def counts(df: DataFrame, user_col: str, **values) -> DataFrame:
        cols = [F.col(user_col).alias("user_id")]
        cols += [values.get(k, zero).alias(k) for k in kinds]
        return df.select(*cols)

    post_pairs = (
        posts.where(F.col("post_type_id").isin(1, 2) & F.col("owner_user_id").isNotNull())
        .select("owner_user_id", "post_type_id", "id")
        .distinct()
        .groupBy("owner_user_id")
        .agg(
            F.count_if(F.col("post_type_id") == 1).alias("q"),
            F.count_if(F.col("post_type_id") == 2).alias("a"),
        )
    )

    def distinct_ids(df: DataFrame) -> DataFrame:
        return (
            df.where(F.col("user_id").isNotNull())
            .select("user_id", "id")
            .distinct()
            .groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("n"))
        )

    edits = post_history.where(F.col("post_history_type_id").isin(*edit_types))
    activity = (
        counts(post_pairs, "owner_user_id", questions=F.col("q"), answers=F.col("a"))
        .unionByName(counts(distinct_ids(comments), "user_id", comments=F.col("n")))
        .unionByName(counts(distinct_ids(badges), "user_id", badges=F.col("n")))
        .unionByName(counts(distinct_ids(edits), "user_id", edits=F.col("n")))
        .groupBy("user_id")
        .agg(*[F.sum(k).cast("bigint").alias(k) for k in kinds])
    )
    profile = users.select(F.col("id").alias("user_id"), "display_name").join(
        activity, "user_id", "left"
    )
    return profile.select(
        "user_id", "display_name", *[F.coalesce(F.col(k), zero).alias(k) for k in kinds]
    )


USER_ACTIVITY_SUMMARY_SQL = """
SELECT u.id AS user_id, u.display_name,
  (SELECT count(DISTINCT id) FROM posts p WHERE p.post_type_id = 1 AND p.owner_user_id = u.id) AS questions,
  (SELECT count(DISTINCT id) FROM posts p WHERE p.post_type_id = 2 AND p.owner_user_id = u.id) AS answers,
  (SELECT count(DISTINCT id) FROM comments c WHERE c.user_id = u.id) AS comments,
  (SELECT count(DISTINCT id) FROM badges b WHERE b.user_id = u.id) AS badges,
  (SELECT count(DISTINCT id) FROM post_history h WHERE h.user_id = u.id
     AND h.post_history_type_id IN (4, 5, 6, 24)) AS edits
FROM users u
"""
