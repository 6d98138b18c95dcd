"""tickerlake: a Spark-native market-data lake.

The package turns raw market-data inputs (trade prints, landed provider
payloads, user requests, event-bus traffic, job-status polls and object
listings) into the tables a market-data team works with: a ticker dimension,
silver daily bars, enriched gold bars, run ledgers and retention manifests.

Every transform is a function from DataFrame to DataFrame built on the public
PySpark API, so batch jobs and Structured Streaming jobs share the same code.
"""

__version__ = "0.1.0"
