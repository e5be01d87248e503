"""orderlens: order analytics on Spark.

Every analysis is a lazy ``DataFrame -> DataFrame`` function over the prepared order
table (see :func:`orderlens.plans.prepare.prepare_orders`).  Results are small tables
that can be written with :mod:`orderlens.sources.export` or handed to any charting tool.
"""

__all__ = ["schema"]
