"""Predictive monitoring of business-application server fleets on Apache Spark.

The package turns raw server text logs, stored metric replies, alert deliveries
and business tables into typed event tables, rollups, risk scores, forecasts and
an alert outbox.  Every operator is a ``DataFrame -> DataFrame`` function that
works for one server or a whole fleet: hosts, disks, tenants and queues are
grouping keys, never loops.

Layout:

* ``sources``   - readers for the raw tables and log files, with explicit schemas.
* ``functions`` - reusable column expressions and per-group numeric kernels.
* ``operators`` - the analyses, grouped by domain.
* ``plans``     - end-to-end jobs that read the raw tables and run operators.
* ``streaming`` - Structured Streaming versions of the hourly jobs.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]


def _ship_by_value() -> None:
    """Pickle this package's functions by value, so pandas UDF workers need no installed copy."""
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
