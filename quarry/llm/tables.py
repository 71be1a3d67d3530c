"""Tables that an operator writes once and reads back, and keys for their rows."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.lineage import staged

BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def limit_batches(spark: SparkSession, rows: int = 500) -> None:
    """Send at most ``rows`` rows at once to Python for the rest of the session.

    Spark's usual 10,000 are meant for short values. With whole texts such a batch takes tens of
    megabytes several times over in each task, beyond the executor's heap. Results do not change.
    """
    now = int(spark.conf.get(BATCH_ROWS))
    if not 0 < now <= rows:
        spark.conf.set(BATCH_ROWS, str(rows))


def keyed(docs: DataFrame, id_column: str) -> tuple[DataFrame, Column, Column]:
    """``docs`` with two numbers that order its rows by id and tell rows of equal id apart.

    The second one comes from the row's place in its file; rows that are not read from files are
    written first. A null id comes after all others.
    """
    try:
        place = docs.metadataColumn("_metadata")
        docs.select(place["row_index"]).schema
    except AnalysisException:
        docs = staged(docs, "documents")
        place = docs.metadataColumn("_metadata")
    order = F.coalesce(F.col(id_column).cast("bigint"), F.lit((1 << 63) - 1))
    return docs, order, F.xxhash64(place["file_path"], place["row_index"])
