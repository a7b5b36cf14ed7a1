"""Ingestion and fraud analytics for a bus-ticket marketplace, as Spark jobs.

Subpackages: ``functions`` (column expressions), ``operators`` (deduplication, shaping, decoding,
joins), ``sources`` (tables, JDBC, the API lookup), ``plans`` (the jobs and queries, each taking a
SparkSession and a folder of source tables) and ``streaming`` (the continuous jobs).
"""
