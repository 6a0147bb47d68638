"""Structured Streaming jobs that incrementally update stored tables.

Billing events can arrive over a year late and must still restate their month, so no job uses a
watermark. Results are independent of arrival order, micro-batch boundaries and restarts.
"""
