"""starloom: a retail sales warehouse built on Spark DataFrames.

The package turns three raw feeds (a customer master, a product master and a
transaction feed) into a star schema of five dimensions and one fact table, sets
aside every line that cannot be loaded together with its reason, and answers a
suite of OLAP reports over the result.  Loads run as batch jobs or as
Structured Streaming micro-batches with atomic, replay-safe commits.

Sub-packages:

* ``functions`` - column expressions: text parsing, calendar attributes, money.
* ``sources``   - readers for the raw feeds (Parquet, CSV by header, JDBC).
* ``operators`` - DataFrame-to-DataFrame building blocks: dimensions, fact
  enrichment, surrogate keys, quality checks, OLAP helpers.
* ``plans``     - whole jobs and reports over a warehouse handle.
* ``streaming`` - streaming loads, restart and replay, late-customer retries.
"""

__version__ = "0.1.0"
