"""changeflow: change-data-capture analytics on Spark.

Type-tagged change records are normalised into envelopes, landed as
date-partitioned NDJSON and Parquet, staged as a typed change log with contract
and data-quality checks, and folded into Type 1 and Type 2 slowly changing
dimensions by full refresh, incremental batch or Structured Streaming.
"""

__version__ = "0.1.0"
