"""tidemark: change-data-capture on Spark.

Reads change records that a capture connector has landed (one JSON envelope per
message), classifies and decodes them, and turns them into audit logs,
current-state replicas, row histories, schema histories and monitoring tables.
Every operator is a plain DataFrame-to-DataFrame function built on Spark's
public API, usable in batch jobs and, where it is row-wise, on streams.
"""

__version__ = "0.1.0"
