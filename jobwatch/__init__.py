"""jobwatch: monitoring of a batch job scheduler as Spark jobs.

The package turns landed scheduler exports (XML job definitions) and landed
listing pages (HTML run feeds) into a job catalog, a run history and the
reports built on them: a failure report with ownership and workload class,
blacklist candidates and aging, dependency graphs, runtime statistics and
learned risk scores.

Layout:

- ``functions``: Column expressions (timestamps, durations, rule folds).
- ``sources``: readers for landed XML and HTML, table loading and writing.
- ``operators``: reusable DataFrame operators (unify, merges, diffs, graph
  algorithms, exact and approximate statistics).
- ``plans``: end-to-end datasets built from the operators.
- ``streaming``: the same work driven by Structured Streaming.
- ``jobs``: one entry point per dataset, taking ``(spark, data_dir)``.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming", "jobs"]
