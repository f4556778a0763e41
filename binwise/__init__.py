"""binwise: warehouse put-away and order-picking data on Spark.

The package turns ERP extracts and warehouse state tables into the queues a
garment warehouse works from: tagged pieces waiting to be shelved, sales
orders waiting to be picked, the stock in every bin and the bin each order
line is picked from.  Every job is a DataFrame plan; state tables are kept as
versioned Parquet folders so one refresh is published at once.

Layout:

* ``schemas``    declared schemas of every input and state table
* ``sources``    Parquet/JDBC scans, sinks and the versioned table store
* ``functions``  column expressions (code parsing, stamps, guarded arithmetic)
* ``operators``  reusable relational steps (anti joins, keyed updates, top-n)
* ``plans``      the domain jobs: stock, allocation, tags, orders, cycle
* ``streaming``  Structured Streaming versions of the queue refreshes
* ``jobs``       one runnable function per job, taking (spark, table folder)
"""

__all__ = ["schemas", "session"]
