"""ledgerlane: multi-tenant ERP ingestion, cleaning and delivery on Spark.

The package turns the work of a per-tenant ERP data pipeline into Spark jobs:

* ``sources``   - reading source databases (partitioned JDBC), the extract CSV
  dialect, catalog tables, object listings and the Parquet input tables.
* ``functions`` - column expressions: locale amount parsing, key and path
  building, transfer status rules.
* ``operators`` - DataFrame -> DataFrame building blocks (current object
  versions, first-row removal, batch assignment, ledger hierarchy, ...).
* ``plans``     - the named jobs; each takes ``(spark, root)`` where ``root``
  is a folder holding one Parquet file or folder per input table.
* ``streaming`` - Structured Streaming forms of the batch gate, request
  validation, incremental cleaning and version archiving.
"""

__version__ = "0.1.0"


def _ship_by_value() -> None:
    """Serialise this package's functions by value when Spark ships them to
    Python workers, so executors need not have the package installed."""
    import sys
    try:
        from pyspark import cloudpickle
        cloudpickle.register_pickle_by_value(sys.modules[__name__])
    except (ImportError, AttributeError, ValueError):
        pass


_ship_by_value()
