"""Structured Streaming jobs that update warehouse tables as fetches and dumps arrive.

Fetches can arrive days late, out of order and more than once, and none may be dropped. The jobs
therefore use no watermarks, and results are independent of micro-batch boundaries.
"""
