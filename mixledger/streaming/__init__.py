"""Structured Streaming jobs that incrementally update tables as files arrive.

No job sets a watermark, because a late response or snapshot must still update its event date. Jobs
are idempotent and produce the same tables regardless of arrival order. Each micro-batch appends
its changes instead of rewriting data, so its cost does not grow with table size.
"""
