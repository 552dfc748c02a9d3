"""Structured Streaming jobs that incrementally update tables as files arrive in a folder.

Each job is a function `job(spark, data, output, ...)` that processes any new files and returns
its table. When restarted with the same `output`, it resumes from its checkpoint.

Late data is never dropped. A watermark would drop late rows, and without one Spark's state store
would retain every event. Jobs that need past events therefore persist them in an event log, and
each batch reads back only the days that it affects.
"""
