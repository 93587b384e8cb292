"""Structured Streaming jobs that update tables incrementally as source files arrive.

Records can arrive weeks late and must not be dropped, so no job sets a watermark. Each job converges to the
result of its batch counterpart, regardless of arrival order, micro-batch boundaries and restarts.
"""
