"""fraglens: Spark-native game-telemetry analytics for cheat detection.

The library ingests JSON player events from a message topic into day-partitioned
tables, flags suspicious events with ordered threshold rules, builds one feature
row and a risk score per player and day, and answers ranking, quality and
behaviour reports.  Every operator is a ``DataFrame -> DataFrame`` function, so
the same logic serves batch jobs and Structured Streaming queries.

Sub-packages:

* ``functions``  column expressions: rules, severity, time parsing and formatting
* ``sources``    the message topic, the warehouse tables and table maintenance
* ``operators``  detection, features, session scans, quality and reports
* ``plans``      ready-to-run jobs over a folder of tables
* ``streaming``  continuous ingest and stateful live views

``fraglens.session`` holds the settings the plans are designed around, and
``python -m fraglens`` runs ingest, the daily job, backfills, live views and reports.
"""

__version__ = "0.1.0"
