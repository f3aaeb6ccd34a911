"""fraudmart: daily bank feed loads, type-2 history and a cumulative fraud report on Spark.

Sub-packages: ``functions`` (column expressions, ordered per-card scans),
``sources`` (tables, landing listing, text and workbook feeds), ``operators``
(staging, history, joins, rules, report rows, audits), ``plans`` (stored
tables, daily run, backfill, ready-made jobs) and ``streaming`` (file-driven
ingestion and reporting).
"""
