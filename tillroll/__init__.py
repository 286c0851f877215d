"""tillroll: retail sales ingestion, cleaning, star-schema loading and reporting on Spark.

The library turns six messy retail sources (a customer table, a paged card
document, a store service, a product file, an order-line table and a sale-time
feed) into a typed, key-checked star schema and runs sales reports over it.
Every step is a lazy Spark DataFrame plan, so the same code runs on a laptop
and on a cluster.

Layout:

* ``functions``  column expressions (dates, weights, phones, money, durations)
* ``operators``  reusable DataFrame transforms (sentinels, row ids, gaps, checks)
* ``sources``    readers and writers for each kind of source and sink
* ``plans``      table cleaners, reports and the load jobs built from the above
* ``streaming``  incremental versions of the fact and date loads and totals
"""

__version__ = "0.1.0"
