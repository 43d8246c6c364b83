"""tillflow: retail load and audit jobs on Apache Spark.

The package turns raw retail extracts (clients, products, stores) and hourly
till files into clean warehouse tables, checks them on the way in, and answers
audit questions about what was loaded and when.

Layout:

* ``tillflow.schemas``    - declared input schemas and warehouse table specs.
* ``tillflow.functions``  - Column -> Column building blocks (typing, parsing).
* ``tillflow.sources``    - reading extracts and landing files, file selection.
* ``tillflow.operators``  - DataFrame -> DataFrame steps: dedup, joins, checks,
  feed reports.
* ``tillflow.plans``      - warehouse tables, load pipelines, reloads, audit log.
* ``tillflow.streaming``  - continuous ingestion of landing files.
* ``tillflow.jobs``       - ready-to-run read-only jobs over a raw zone folder.
"""

__version__ = "0.1.0"
