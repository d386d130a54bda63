"""fleetpulse: bus-fleet telemetry analytics on Apache Spark.

The package turns the raw GPS topic of a bus fleet into validated lake tables,
per-event labels against the route (off route, speeding, hard braking, normal),
serving status tables and safety metrics. Every operator is a
``DataFrame -> DataFrame`` function built from Spark SQL expressions, so the same
rules serve batch jobs and Structured Streaming queries.

Layout:

* ``functions``  - column expressions (JSON field kinds, ISO instants, rounding).
* ``sources``    - batch and streaming readers for the tables.
* ``operators``  - parsing, route lookup, labelling, metrics, status, audits.
* ``plans``      - lake jobs (bronze, silver, gold) and table maintenance.
* ``streaming``  - the live jobs and their idempotent keyed sinks.
"""

from fleetpulse.session import run_dir, work_root

__all__ = ["run_dir", "work_root"]
