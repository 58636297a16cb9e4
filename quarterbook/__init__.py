"""Quarterly expense analytics for health-plan companies, built on Apache Spark.

``functions``  column expressions: text, money, tax IDs, periods, links, display formats
``sources``    readers and writers: downloads, archives, filings, registry files, stored tables, databases
``operators``  DataFrame transformations: cleaning, validation, analytics, lookups
``models``     forecasts, peer groups and the claim classifier
``jobs``       batch jobs that write output: downloads, the quarterly ETL, warehouse loads and maintenance
``streaming``  incremental versions of the same processing, using Structured Streaming
``plans``      named queries that run over a directory of Parquet tables
"""

__version__ = "0.1.0"
