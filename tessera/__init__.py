"""tessera: data-quality and analytics jobs written as plain PySpark DataFrame code.

Subpackages:

- ``functions``: column expressions (Unicode trimming, strict date parsing, rounding modes,
  statistical tail probabilities).
- ``sources``: table loading, CSV/JSON/Parquet sinks, JSON page parsing and a retrying fetcher.
- ``operators``: reusable DataFrame -> DataFrame operators (validation, integrity audits,
  cleaning, profiling, ordered computations, hierarchy walks, statistics, models).
- ``plans``: the jobs bound to concrete tables, one function ``(spark, data_dir) -> DataFrame``
  per query.
- ``streaming``: Structured Streaming versions of the counters and the report refresh.
"""

__version__ = "0.1.0"
