"""quarry: Spark-native analytics over question-and-answer community data dumps.

The package reads the dump (XML record lines, CSV exports, or tables already staged as
Parquet), types it, and answers questions about users, badges, posts, comments, tags and
revision history. Every analysis is a function from DataFrames to a DataFrame built only from
Spark's own operators, so Catalyst plans it and the work runs on the executors.

Layout:

- ``quarry.schemas``      entity schemas, in dump column order
- ``quarry.sources``      dump-line parsers (XML and CSV) and table readers
- ``quarry.functions``    column expressions (strict typing, tag extraction, ordering)
- ``quarry.operators``    reusable relational building blocks (latest version, sessions, graphs)
- ``quarry.plans``        the analyses, grouped by entity
- ``quarry.streaming``    incremental versions of the counting and ingest jobs
- ``quarry.sinks``        CSV, delimited text, JSON-lines and Parquet writers
- ``quarry.queries``      one ``(spark, data_dir)`` entry point per named query
"""

__version__ = "0.1.0"
