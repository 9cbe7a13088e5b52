"""siltworks: refine semi-structured JSON feeds into typed, partitioned tables on Spark.

Records travel raw -> bronze -> silver. Bronze keeps every delivered line untouched
with ingestion metadata and a mutable ``status``; silver holds typed rows of records
whose key could be read. Records whose key is unusable are quarantined in bronze and
repaired later from a dimension table. Two record types ship with the library:
device activity readings and movie catalogue entries.

Sub-packages:

* ``functions``  column expressions: lenient casts, JSON payload parsing.
* ``sources``    readers for raw text, JSON documents and stored tables.
* ``operators``  table-level building blocks: bronze ingest, checked appends,
                 status merges, catalog registration, repair, derived relations.
* ``plans``      the pipelines that chain operators into runs.
* ``streaming``  Structured Streaming forms of the ingest and load jobs.
* ``jobs``       runnable jobs over a folder of input tables, each returning a DataFrame.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
