"""Reports on user accounts: views, reputation, votes, sign-ups, inactivity, age.

Every function takes the typed ``users`` table and returns a DataFrame; none runs a job.
Each ``*_SQL`` constant states the same result in plain SQL over a table named ``users``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.ordering import desc_last, top
from quarry.functions.time import ntz
from quarry.operators.stacking import stack_counts

# English number words used in the inactivity labels, one to nine.
NUMBER_WORDS = ("one", "two", "three", "four", "five", "six", "seven", "eight", "nine")

# Upper bounds (inclusive) of the first three age bands; the last band is open.
AGE_BANDS = (("teenagers", 20), ("youth", 27), ("middle_aged", 40))
OPEN_AGE_BAND = "aged"


def users_top_viewed(users: DataFrame, n: int | None = 20) -> DataFrame:
    """The ``n`` users whose profiles were viewed most; NULL views last, ties by id."""
    return top(
        users.select("id", "display_name", "views"), n, desc_last("views"), F.col("id").asc()
    )


USERS_TOP_VIEWED_SQL = """
SELECT id, display_name, views FROM users
ORDER BY views DESC NULLS LAST, id ASC LIMIT 20
"""


def users_top_reputation(users: DataFrame, n: int | None = 100) -> DataFrame:
    """The ``n`` users with the highest reputation (as numbers), with their location."""
    return top(
        users.select("id", "display_name", "location", "reputation"),
        n,
        desc_last("reputation"),
        F.col("id").asc(),
    )


USERS_TOP_REPUTATION_SQL = """
SELECT id, display_name, location, reputation FROM users
ORDER BY reputation DESC NULLS LAST, id ASC LIMIT 100
"""


def users_most_positive(
    users: DataFrame, up_votes_over: int = 10_000, n: int | None = 100
) -> DataFrame:
    """Users with more than ``up_votes_over`` up-votes, by up-votes minus down-votes."""
    kept = users.where(F.col("up_votes") > up_votes_over).select(
        "id",
        "display_name",
        "reputation",
        "up_votes",
        "down_votes",
        (F.col("up_votes") - F.col("down_votes")).alias("vote_diff"),
    )
    return top(kept, n, desc_last("vote_diff"), F.col("id").asc())


USERS_MOST_POSITIVE_SQL = """
SELECT id, display_name, reputation, up_votes, down_votes, up_votes - down_votes AS vote_diff
FROM users WHERE up_votes > 10000
ORDER BY vote_diff DESC NULLS LAST, id ASC LIMIT 100
"""


def users_created_per_year(users: DataFrame) -> DataFrame:
    """Accounts per calendar year of creation, ascending; an unknown year is a NULL group."""
    return (
        users.groupBy(F.year("creation_date").alias("create_year"))
        .agg(F.count(F.lit(1)).alias("account_count"))
        .orderBy(F.col("create_year").asc_nulls_first())
    )


USERS_CREATED_PER_YEAR_SQL = """
SELECT CAST(year(creation_date) AS INTEGER) AS create_year, count(*) AS account_count
FROM users GROUP BY 1 ORDER BY 1 NULLS FIRST
"""


def users_inactivity(users: DataFrame, last_year: int = 2016, years: int = 9) -> DataFrame:
    """For k = 1..``years``: users last seen strictly before 1 December of ``last_year + 1 - k``.

    One scan and one aggregate of ``years`` conditional counts, then one row per k. A NULL
    last access counts in no row, and zero rows are kept.
    """
    rows = []
    for k in range(1, years + 1):
        cutoff = ntz(f"{last_year + 1 - k:04d}-12-01")
        label = f"{NUMBER_WORDS[k - 1]} year inactivity" if k <= len(NUMBER_WORDS) else None
        rows.append((k, label, F.col("last_access_date") < cutoff))
    counts = stack_counts(users, rows, ("years_inactive", "label", "user_count"))
    return counts.withColumn("years_inactive", F.col("years_inactive").cast("bigint"))


USERS_INACTIVITY_SQL = """
SELECT k AS years_inactive, label, count(*) FILTER (WHERE u.last_access_date < make_timestamp(2017 - k, 12, 1, 0, 0, 0)) AS user_count
FROM (VALUES (1, 'one year inactivity'), (2, 'two year inactivity'), (3, 'three year inactivity'),
             (4, 'four year inactivity'), (5, 'five year inactivity'), (6, 'six year inactivity'),
             (7, 'seven year inactivity'), (8, 'eight year inactivity'), (9, 'nine year inactivity')) AS t(k, label)
LEFT JOIN users u ON TRUE
GROUP BY k, label ORDER BY k
"""


def age_band_conditions(age_col: str = "age", id_col: str = "id") -> list[tuple]:
    """``(band, condition)`` pairs; ends inclusive, NULL ages and ids in no band."""
    age = F.col(age_col)
    present = F.col(id_col).isNotNull()
    bands, lower = [], None
    for name, upper in AGE_BANDS:
        in_band = age <= upper if lower is None else (age > lower) & (age <= upper)
        bands.append((name, present & in_band))
        lower = upper
    bands.append((OPEN_AGE_BAND, present & (age > lower)))
    return bands


def users_age_bands(users: DataFrame) -> DataFrame:
    """Users with an id in each age band; always four rows, zero counts kept."""
    rows = [(name, cond) for name, cond in age_band_conditions()]
    return stack_counts(users, rows, ("age_band", "user_count"))


USERS_AGE_BANDS_SQL = """
SELECT b.age_band, count(*) FILTER (WHERE CASE b.age_band
    WHEN 'teenagers' THEN u.age < 21
    WHEN 'youth' THEN u.age BETWEEN 21 AND 27
    WHEN 'middle_aged' THEN u.age BETWEEN 28 AND 40
    ELSE u.age > 40 END AND u.id IS NOT NULL) AS user_count
FROM (VALUES ('teenagers'), ('youth'), ('middle_aged'), ('aged')) AS b(age_band)
LEFT JOIN users u ON TRUE
GROUP BY b.age_band
"""


def user_cohort_retention(users: DataFrame, active_since: str = "2016-12-01") -> DataFrame:
    """Per sign-up year: accounts, and how many were seen since ``active_since``, before, never."""
    cutoff = ntz(active_since)
    seen = F.col("last_access_date")
    return (
        users.groupBy(F.year("creation_date").alias("create_year"))
        .agg(
            F.count(F.lit(1)).alias("accounts"),
            F.count_if(seen >= cutoff).alias("active_last_year"),
            F.count_if(seen < cutoff).alias("inactive"),
            F.count_if(seen.isNull()).alias("unknown_access"),
        )
        .orderBy(F.col("create_year").asc_nulls_first())
    )


USER_COHORT_RETENTION_SQL = """
SELECT CAST(year(creation_date) AS INTEGER) AS create_year, count(*) AS accounts,
       count(*) FILTER (WHERE last_access_date >= TIMESTAMP '2016-12-01') AS active_last_year,
       count(*) FILTER (WHERE last_access_date < TIMESTAMP '2016-12-01') AS inactive,
       count(*) FILTER (WHERE last_access_date IS NULL) AS unknown_access
FROM users GROUP BY 1
"""


def user_reputation_bands(users: DataFrame, posts: DataFrame) -> DataFrame:
    """Users and answers per reputation band, to see who writes the answers.

    Bands are decades of reputation: band k holds reputations from 10^k to 10^(k+1) - 1 (band 0
    is 1 to 9; reputations below 1 and NULL form a NULL band). ``answers`` counts distinct
    answer ids owned by the band's users; ``answer_share`` is their part of all answers owned
    by known users.
    """
    band = F.when(
        F.col("reputation") >= 1, F.floor(F.log10(F.col("reputation").cast("double")))
    ).cast("bigint")
    people = users.select(F.col("id").alias("owner_user_id"), band.alias("band"))
    answers = (
        posts.where((F.col("post_type_id") == 2) & F.col("owner_user_id").isNotNull())
        .select("owner_user_id", "id")
        .distinct()
        .groupBy("owner_user_id")
        .agg(F.count(F.lit(1)).alias("answers"))
    )
    joined = people.join(answers, "owner_user_id", "left")
    per_band = joined.groupBy("band").agg(
        F.count(F.lit(1)).alias("users"),
        F.coalesce(F.sum("answers"), F.lit(0)).cast("bigint").alias("answers"),
    )
    total = per_band.agg(F.sum("answers")).scalar()
    return per_band.withColumn(
        "answer_share", F.when(total > 0, F.col("answers") / total).otherwise(F.lit(0.0))
    ).orderBy(F.col("band").asc_nulls_first())


USER_REPUTATION_BANDS_SQL = """
WITH a AS (SELECT owner_user_id, count(DISTINCT id) AS answers FROM posts
           WHERE post_type_id = 2 AND owner_user_id IS NOT NULL GROUP BY owner_user_id),
b AS (SELECT CASE WHEN u.reputation >= 1 THEN CAST(floor(log10(u.reputation)) AS BIGINT) END AS band,
             count(*) AS users, CAST(coalesce(sum(a.answers), 0) AS BIGINT) AS answers
      FROM users u LEFT JOIN a ON a.owner_user_id = u.id GROUP BY 1)
SELECT band, users, answers,
       CASE WHEN (SELECT sum(answers) FROM b) > 0 THEN answers / (SELECT sum(answers) FROM b) ELSE 0.0 END
         AS answer_share
FROM b ORDER BY band NULLS FIRST
"""
