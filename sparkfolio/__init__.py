"""sparkfolio: DataFrame operators for profiling, cleaning, regression,
retail analytics, app funnels, inventory ledgers and legal-text tagging.

Every operator takes and returns Spark DataFrames; row-level work runs on
executors and only small parameter tables (fences, vocabularies, p x p
moment matrices) reach the driver.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]


def _ship_by_value() -> None:
    """Pickle this package's functions by value, so Python workers can run
    its UDFs without the package being installed on every executor."""
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
