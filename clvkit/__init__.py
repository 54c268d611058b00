"""Customer lifetime value analytics on Spark.

The package cleans landed retail invoice lines, rolls them up into per-customer
recency / frequency / monetary features, derives a formula value label, selects
features, trains and compares regression models, scores customers in batch or
as a stream, and groups scored customers into value tiers with profile reports.

Layout:

* ``sources``   - declared schemas, table readers, writers and the model store.
* ``functions`` - column expressions (text parsing, day counts, rounding).
* ``operators`` - ``DataFrame -> DataFrame`` building blocks.
* ``plans``     - jobs over stored tables, one function per named query.
* ``streaming`` - Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
