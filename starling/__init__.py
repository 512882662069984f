"""Star-schema loading on Apache Spark.

Turns a flat sales feed into a gold star schema (four dimensions and one
fact) and keeps it current with Type 1 upserts: changed attributes are
overwritten, new members get dense surrogate keys, and nothing keeps
history. Every step is a DataFrame transformation so Catalyst plans it and
the work scales with the cluster.

- ``spec`` and ``carsales``: declarative dimensions and fact, and the car-sales configuration.
- ``functions``: column expressions (category, revenue per unit, sale dates).
- ``operators``: merges, dense keys, lookups, deduplication, sketches, extracts.
- ``sources``: readers, the load-run history and the warehouse that publishes by repointing.
- ``plans``: the jobs (ingest, loads, audits, reports) and their reference SQL.
- ``streaming``: the same loads as Structured Streaming jobs.
- ``registry``: every job by name; ``python -m starling JOB FOLDER`` runs one.
"""
