"""Keyed totals, timers, recoverable ingestion and checkpoint audits on PySpark.

All components share one record schema: ``seq, key, value, ts_ms, arrival_ms``. ``ts_ms`` is event
time (sender's clock) and ``arrival_ms`` is ingestion time (receiver's clock). *Arrival order* is
``arrival_ms``, then ``seq``. Null is a valid key, null values count as 0, and sums are 64-bit.
"""
