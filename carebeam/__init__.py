"""carebeam: Spark jobs that turn delivered clinic appointment records into clean,
queryable bronze, silver, gold and warehouse tables, and the reports built on them.

Every step is a DataFrame transformation built from Spark's own expressions, so
Catalyst plans it and the work is partitioned across the cluster.

Modules: ``functions`` (column expressions), ``operators`` (generic DataFrame
operators), ``sources`` (readers and writers), ``plans`` (the layers, jobs and
reports), ``streaming`` (Structured Streaming jobs), ``schemas`` and
``session``.
"""
