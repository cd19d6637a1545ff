"""Layered warehouse loading, data-quality checks and reconciliation on Spark.

The library is a set of ``DataFrame -> DataFrame`` functions grouped as:

* ``wardcheck.functions``  column expressions (rounding, keys, text clean-up),
* ``wardcheck.sources``    reading and writing tables, partitioned datasets and CSV,
* ``wardcheck.operators``  generic operators: filters, insert-only merges, surrogate
  keys, checks, dataset diffs, rule contracts, markup extraction, sketches, clustering,
* ``wardcheck.plans``      the healthcare-visits warehouse built from those operators,
* ``wardcheck.streaming``  the same loads and marts kept current from a stream.
"""

__version__ = "0.1.0"
