"""tarmac: airline on-time analytics on Apache Spark.

The package turns monthly on-time flight records into cleaned flight tables and
answers delay, popularity, distribution and two-leg itinerary questions over
them, in batch and over a flight message stream.

Every operator is a ``DataFrame -> DataFrame`` transform built from Spark's
DataFrame API; none triggers an action or creates a session.  Jobs that read
and write storage live in :mod:`tarmac.plans` and :mod:`tarmac.streaming`.
"""

__all__ = ["schema"]
