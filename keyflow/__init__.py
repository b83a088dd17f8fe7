"""keyflow: keyed event logs and changelog tables on Apache Spark.

The library turns raw keyed logs (rows of ``seq``, ``key``, ``value``) into the
results of five classic stream jobs, in batch and on Structured Streaming:

* word counts over a text log,
* counts of users per current favourite colour, with retraction,
* per-account running balances, exactly once,
* enrichment of purchases from a changing profile table (snapshot and as-of),
* a plain log copy.

Sub-packages:

``sources``    reading the logs with their declared schemas, file logs, versioned tables
``functions``  column expressions (tokenizing, wire formats, JSON decoding, time text)
``operators``  DataFrame to DataFrame building blocks (tables from logs, ordered
               per-key aggregates that stay balanced under hot keys, lookup joins)
``plans``      the batch jobs, each a function of ``(spark, tables_dir)``
``streaming``  the same jobs on Structured Streaming, with checkpoints
"""

__version__ = "0.1.0"
