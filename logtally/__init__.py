"""logtally: Spark-native analytics over city tables and ordered event logs.

The package is a set of ``DataFrame -> DataFrame`` operators (``operators``),
column functions (``functions``), declared-schema readers and writers
(``sources``), whole batch jobs that read a data folder (``plans``) and
Structured Streaming jobs (``streaming``).

Every operator that depends on arrival order takes an explicit ``seq`` column
and is built on :mod:`logtally.operators.ordered`, which spreads ordered scans
over many tasks instead of one.
"""

__version__ = "0.1.0"
