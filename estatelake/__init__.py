"""Property-market statistics lake on Apache Spark.

The package stages landed monthly and whole-period area statistics, builds
curated trend and department tables, loads them as named warehouse tables and
runs the market reports over them. It also ingests the raw CSV deliveries the
statistics arrive in, audits deliveries and revisions, and keeps the staged and
current tables up to date with Structured Streaming.

Layout:

* ``functions`` - column expressions (code padding, rounding, header names,
  CSV field splitting).
* ``sources`` - readers and writers: landed tables, CSV text, the warehouse.
* ``operators`` - DataFrame-to-DataFrame table work (staging, curation,
  reports, audits, revisions, hierarchy checks, approximate profiles,
  delivery parsing).
* ``plans`` - pipelines that chain operators with storage (stage, curate,
  load, report, refresh, resume) and the named jobs built on them.
* ``streaming`` - Structured Streaming versions of staging, trends, revision
  merging and CSV delivery ingest.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
