"""tidewater: Spark jobs for a small weather, web-session and article-search warehouse.

The library is organised by role:

* ``sources``   read raw tables, landed API payloads and landed CSV extracts;
* ``functions`` column expressions (text helpers, dot products, hashed embeddings);
* ``operators`` DataFrame-to-DataFrame building blocks (current state, windows,
  data tests, type-2 history, forecasting, sequential ids, vector search);
* ``sinks``     table writers with write-audit-publish semantics;
* ``streaming`` Structured Streaming versions of the incremental loads;
* ``plans``     the end-to-end jobs, each a function of ``(spark, data_dir)``.
"""

__all__ = ["functions", "operators", "plans", "sinks", "sources", "streaming"]
