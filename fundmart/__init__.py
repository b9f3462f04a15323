"""fundmart: mutual-fund data cleaning, warehousing and analytics on Apache Spark.

The package is organised by layer:

* ``fundmart.sources``   - reading raw datasets (Parquet, CSV), fetching price histories, sinks.
* ``fundmart.functions`` - column expressions (dates, text, exact rounding, JSON, lookups).
* ``fundmart.operators`` - generic DataFrame operators (cleaning, time series, aggregates, quality checks).
* ``fundmart.plans``     - the fund-domain jobs built from the operators (cleaning, reports, analyses).
* ``fundmart.streaming`` - Structured Streaming versions of the ingestion jobs.
* ``fundmart.jobs``      - one entry point per job, taking ``(spark, data_dir)``.
"""

__version__ = "0.1.0"
