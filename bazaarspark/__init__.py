"""bazaarspark: Spark jobs for multi-vendor commerce data.

The package turns the per-request logic of an online marketplace (dashboards,
catalog listings, carts, coupons, vendor ledgers, reviews, payment webhooks and
search intents) into DataFrame jobs over whole tables and streams.

Layout:

- ``sources``   typed reads of the shop tables, conforming and publishing snapshots
- ``functions`` shared column expressions: revenue rules, money, text, ranking
- ``operators`` one module per business area; DataFrames in, DataFrames out
- ``streaming`` Structured Streaming jobs over payment webhook deliveries
- ``plans``     ready-to-run jobs of ``(spark, source_dir)`` that read the tables
  and call the operators, each with a SQL statement of what it computes
"""

__version__ = "0.1.0"
