"""Training-corpus operators: sharding, scoring, deduplication, filtering and packing of documents.

Each module holds the operator (functions on DataFrames or columns) and, at its end, a job of
`(spark, tables_folder) -> DataFrame` that applies it to the `documents` table there. Nothing
outside this package imports it.
"""
