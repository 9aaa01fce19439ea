"""meterflow: incremental analytics for monthly taxi-trip deliveries on Spark.

Monthly trip files land with drifting schemas; meterflow loads them by name
into an append-only raw table, keeps a typed and filtered staging table with
trip duration, speed and tip metrics, checks required columns, and publishes
daily and hourly summaries. Every step is a DataFrame operator built from
Spark's own expressions.
"""

__version__ = "0.1.0"
