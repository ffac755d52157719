"""Structured Streaming jobs that incrementally update warehouse tables.

Billing rows can arrive years late and must still be processed, so no job sets a watermark. State per
subscription has a fixed size and is held in Spark's state store. Every table records the last
micro-batch applied to it, which gives exactly-once semantics across restarts.
"""
