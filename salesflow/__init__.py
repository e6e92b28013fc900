"""Retail sale-event analytics on Spark.

Sale messages (customer id key, JSON sale value) are decoded once with Spark's
variant type, split into the profile, location, country and product branches,
aggregated into per-country counts and per-minute product totals, and merged
into primary-key tables.  Every operator is a ``DataFrame -> DataFrame``
function that works the same on batch tables and on Structured Streaming
micro-batches.
"""

from salesflow.session import configure, checkpoint_root, get_session

__all__ = ["configure", "checkpoint_root", "get_session"]
