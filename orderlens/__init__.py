"""orderlens: marketplace order-fulfilment and customer-review analytics on Spark.

The package ingests nine raw marketplace tables (orders, items, payments,
reviews, customers, products, sellers, zip geocodes and a category
translation), cleans them into staging tables, builds and validates a star
schema at order-item grain, serves three analytical views and computes the
fulfilment and sentiment measures of an executive dashboard.  Every step is a
plain function over Spark ``DataFrame``/``Column`` objects so Catalyst plans
the whole chain.

Sub-packages:

* ``functions``  - column expressions (trimming, parsing, durations, zips)
* ``sources``    - raw-table, CSV, staging and JDBC readers and writers
* ``operators``  - cleaning, warehouse builders, views, checks, profiling,
                   measures, sparklines, ranking and quantiles
* ``plans``      - runnable jobs that read a folder of raw tables
* ``streaming``  - Structured Streaming ingest and running aggregates
"""

__version__ = "0.1.0"
