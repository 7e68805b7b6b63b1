"""Structured Streaming jobs that update tables incrementally as files arrive.

The stored tables are the only state. A watermark would evict old keys, and these jobs accept arbitrarily late data.
Every batch is idempotent, so restarts and replayed input do not change the results.
"""
