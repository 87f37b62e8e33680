"""cardledger: a Spark warehouse, ETL and fraud report for retail-bank card transactions.

Sub-packages:

* ``sources``   - declared-schema readers and writers for the feeds and the warehouse
* ``functions`` - column expressions that conform dirty feed values
* ``operators`` - reusable DataFrame operators (latest-per-key, SCD-2 history, as-of join,
  time-sliced windows for skew-safe per-card rules)
* ``plans``     - the jobs: staging, dimensions, enrichment, fraud rules, analytics, ETL
* ``streaming`` - Structured Streaming ingestion and incremental reports
"""

__version__ = "0.1.0"
