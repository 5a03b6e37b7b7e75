"""Streaming loads and running aggregates that process each file exactly once, on arrival.

Arbitrarily late files must still be processed, so a watermark could never evict state and Spark's state
store would grow unbounded on the executors. The streams keep their state in regular tables instead,
committed atomically with their results. Results are independent of micro-batch boundaries and
batch order.
"""
