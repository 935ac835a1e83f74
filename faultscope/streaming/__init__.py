"""Streaming jobs that update tables incrementally.

Log rows can arrive weeks late and must still be counted. A watermark would either drop them or
hold weeks of state in the executors, so these jobs keep their state in stored tables. Each batch
appends its partial aggregates and recomputes only the affected results, so its cost does not grow
with the history. Results are independent of arrival order and batch boundaries.
"""
