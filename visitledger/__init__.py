"""Healthcare visit billing analytics on Spark.

Clinics and insurers deliver delimited files of billed visits. This package
turns those feeds into a clean, deduplicated, segment-enriched visit detail,
publishes revenue reports (rankings, monthly series, pivots, KPIs, a run
audit) and keeps a stored visit fact up to date by append, replace or upsert.

Every step is a ``DataFrame -> DataFrame`` transformation built from Spark's
own column functions, so Catalyst plans the whole chain and the work scales
with the cluster:

* ``visitledger.functions``  column expressions (text, dates, numbers)
* ``visitledger.sources``    readers for feed tables, raw feed files and the store
* ``visitledger.operators``  cleaning, filters, dedup, enrichment, reports, store merge
* ``visitledger.plans``      end-to-end jobs and the named queries
* ``visitledger.streaming``  continuous ingestion of arriving feed files
"""

__version__ = "0.1.0"
