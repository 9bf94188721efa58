"""Let Python workers run this package's UDFs without installing it.

The few operators that run Python on the executors are serialized by value, so
executors only need PySpark, NumPy, pandas and PyArrow, and for text corpora
the packages that the README names.
"""

from __future__ import annotations

_done = False


def ship_by_value() -> None:
    """Register this package with PySpark's pickler, once per process."""
    global _done
    if _done:
        return
    import fareline
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(fareline)
    _done = True
