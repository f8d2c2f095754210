"""Structured Streaming jobs that incrementally update tables.

Each job starts and returns a streaming query. By default the query processes all available data and
stops; use ``TriggerConfig`` to keep it running. On restart, it resumes from its checkpoint without
losing or duplicating input.

Arbitrarily late data is accepted, so a watermark cannot bound Spark's state. Stateful jobs therefore
persist their state in tables, and each micro-batch reads only the partitions it affects.
"""
