"""kontor: account settlement on Apache Spark.

Credits and debits are applied to each account in arrival order. Stale
transactions and overdrafts are rejected, and every decision is recorded
together with the balance it leaves behind. The same rules run over batch
DataFrames and over Structured Streaming, and the keyed JSON logs the
transactions travel in can be decoded, validated, re-keyed, compacted and
written back.
"""

__version__ = "0.1.0"


def _pickle_by_value() -> None:
    """Serialise this package's functions by value when Spark ships them to
    Python workers, so executors need no installed copy of the package."""
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_pickle_by_value()
