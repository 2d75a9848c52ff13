"""listlens: Spark-native analytics over users' title lists and a title catalog.

The package reads two keyed tables -- list entries (one row per title on a
user's list, with the user's gender and age repeated on each row) and the
title catalog (studio and comma-separated genre text) -- and computes
audience, score, popularity and genre reports over them.  Raw CSV export
files that feed both tables are parsed, quarantined and merged by key, in
batch or as a Structured Streaming job.

Layout:

* ``functions`` -- column expressions (genre splitting, strict CSV field
  parsing, percentages).
* ``operators`` -- reusable DataFrame building blocks (dedup by key, counts,
  top-k, lookups with a default, keyed upserts, sketches).
* ``sources``   -- table schemas, input readers and the result-table store.
* ``plans``     -- the analyses and reports, each a lazy DataFrame plan plus
  a ``(spark, data_dir)`` job entry point.
* ``streaming`` -- continuous ingestion of export files.
"""

__version__ = "0.1.0"
