"""Persisted results that are updated incrementally, with no cutoff for late-arriving events.

Each input batch (a "delivery") is first filtered to its new records. Only those are aggregated and
only the affected rows are written, so a full recompute is never needed. The same classes support
scheduled batch runs and, through `shoptrail.streaming`, streaming queries.
"""
