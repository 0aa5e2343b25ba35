"""Structured Streaming versions of the loads and reports.

Orders can arrive months late, so none of these jobs has an event-time watermark. Their results
don't depend on micro-batch boundaries, arrival order or restarts.
"""
