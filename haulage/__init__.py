"""Fleet analytics on Spark.

Operational, warehouse and document-style reports over a road-freight fleet
(vehicles, drivers, trips, vehicle events and telemetry), written as plain
DataFrame functions so that Catalyst plans them and the cluster scales them.

Layout:

* ``haulage.sources``   - reading and writing tables, CSV, JDBC, documents, snapshots
* ``haulage.functions`` - column expressions and scalable global ordering helpers
* ``haulage.operators`` - the reports themselves, ``DataFrame -> DataFrame``
* ``haulage.plans``     - multi-step jobs: validated loads, tier rebuilds, refreshes
* ``haulage.streaming`` - Structured Streaming jobs that keep the documents current
* ``haulage.jobs``      - one entry point per report, taking ``(spark, tables_dir)``
"""

__version__ = "0.1.0"
