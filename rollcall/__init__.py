"""rollcall: clean, match and rank entities described by several inconsistent sources, on Spark.

Subpackages:

- ``functions``: column expressions (base names, case folding, list and score parsing).
- ``operators``: DataFrame operators (name matching, top-k ranking, quality checks,
  graph components, similarity joins, sketches, learned models).
- ``sources``: declared source schemas, CSV ingestion and table sinks.
- ``plans``: the staging tables, reports and profiling jobs built from the operators,
  and the refresh job that writes them.
- ``streaming``: the same totals and gates kept current over streaming sources.
"""
