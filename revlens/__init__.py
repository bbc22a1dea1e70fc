"""revlens: review analytics on Spark.

Turns stored review pages, raw review files, landed review rows and
object-store notifications into per-product keyword lists and pros/cons
summaries, for a whole catalogue in one job.

Layout:
    functions/  Column expressions (ratings, text cleaning, keys, URLs).
    operators/  DataFrame -> DataFrame steps that chain with ``.transform``.
    sources/    Table readers, JSON review-file parsing and file sinks.
    plans/      Named queries of ``(spark, tables_dir) -> DataFrame``.
    streaming/  Structured Streaming versions of the arrival and count jobs.
"""

__version__ = "0.1.0"
