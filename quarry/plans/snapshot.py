"""One consistent snapshot of the raw tables.

Exports overlap and run while people go on writing, so the raw tables hold repeated rows, several
versions of a post, and rows about posts, tags or users that are not there. The snapshot holds none
of these. It is a staged dump like its input, so every query runs on it, and cleaning it again
removes nothing.

Texts are not moved to find orphans: the distinct values of a reference that name no row are few,
and rows are matched with those.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.latest import latest_version
from quarry.operators.lineage import staged
from quarry.sources.tables import table_path

# The references that must name a row, by table: column and the table whose id it holds. Others may
# dangle: texts of deleted users and answers to lost questions stay.
REQUIRED = {
    "users": {},
    "badges": {"user_id": "users"},
    "posts": {},
    "comments": {"post_id": "posts"},
    "tags": {},
    "post_tags": {"post_id": "posts", "tag_id": "tags"},
    "post_history": {"post_id": "posts"},
    "votes": {"post_id": "posts"},
    "post_links": {"post_id": "posts", "related_post_id": "posts"},
}
REPORT = (
    "table_name string, input_rows bigint, repeated_rows bigint, replaced_rows bigint, "
    "orphaned_rows bigint, kept_rows bigint"
)


def distinct_rows(table: DataFrame) -> int:
    """The number of different rows, nulls equal, counted by two 64-bit hashes of each row."""
    # Hashes pass over nulls, so which columns are null is hashed as well.
    row = [*table.columns, *[F.col(c).isNull() for c in table.columns]]
    return table.select(F.xxhash64(*row), F.xxhash64(F.lit(1), *row)).distinct().count()


def lost_values(table: DataFrame, column: str, targets: DataFrame) -> DataFrame:
    """The distinct values of ``column`` that are the id of no row in ``targets``."""
    values = table.select(column).where(F.col(column).isNotNull()).distinct()
    return values.join(targets.select(F.col("id").alias(column)), column, "left_anti")


def build_snapshot(spark: SparkSession, tables: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Clean all nine tables, write them, and report how many rows each kept and lost.

    A row is counted under the first reason that applies. Repeated: of rows equal in every column,
    one stays. Replaced: only the latest version of a post stays. Orphaned: a required reference
    names no row. Clean tables are written to ``out_dir/snapshot/<table>.parquet``, orphaned rows
    to ``out_dir/quarantine/<table>.parquet``.
    """
    report = []
    for name, references in REQUIRED.items():
        table = tables[name]
        clean, orphans = table, None
        for column, target in references.items():
            lost = staged(lost_values(table, column, tables[target]), f"lost-{name}-{column}")
            found = clean.join(lost, column, "left_semi").select(*table.columns)
            orphans = found if orphans is None else orphans.unionByName(found)
            clean = clean.join(lost, column, "left_anti").select(*table.columns)
        if name == "posts":
            clean = latest_version(clean, "id")
        else:
            clean = clean.distinct()
        kept = _write(clean, table_path(f"{out_dir}/snapshot", name))
        orphaned = 0
        if orphans is not None:
            orphaned = _write(orphans.distinct(), table_path(f"{out_dir}/quarantine", name))
        different = distinct_rows(table) if name == "posts" else kept + orphaned
        rows = table.count()
        report.append(
            (name, rows, rows - different, different - kept - orphaned, orphaned, kept)
        )
    return spark.createDataFrame(report, REPORT)


def _write(table: DataFrame, path: str) -> int:
    table.write.mode("errorifexists").parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path).count()
