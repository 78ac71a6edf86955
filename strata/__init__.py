"""strata: bronze / silver / gold analytics for LLM-API usage events on Apache Spark.

The package is a set of DataFrame-to-DataFrame building blocks and the jobs composed
from them:

* ``sources``   - batch readers for files, REST pages, JDBC and landed tables.
* ``sinks``     - table writers, incremental loads, upserts and layout jobs.
* ``functions`` - column expressions (text cleaning, UTC calendar keys, JSON schemas).
* ``operators`` - reusable relational steps (latest row per key, dense keys,
  bounded percentiles, rule-driven cleaning, data-quality checks).
* ``plans``     - the staging, silver and gold tables and the reports built from them.
* ``streaming`` - the Structured Streaming flow from broker topics to the silver table.

Every job is expressed with the DataFrame API so Catalyst can prune columns, push
filters into the Parquet scans and plan partial aggregation before each shuffle.
"""

__version__ = "0.1.0"
