"""featurekiln: a Spark-native feature store for clickstream events.

Events are ingested from a topic or an appended log, resolved to one row per
event id, turned into per-entity trailing-window features, stored as an
offline snapshot history and an online key/value table, checked for quality,
and exported as training sets and warehouse load files. Every operator is a
lazy DataFrame transformation; I/O happens only in ``sources``, ``plans`` and
``streaming``.
"""

__all__ = ["config", "schemas"]
