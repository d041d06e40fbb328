"""Live tables maintained by Structured Streaming.

Plays arrive up to ten days late and re-sent duplicates even later, so these jobs set no watermark
and never drop late data. Streaming state holds at most one row per viewer or per day. Per-event
state is stored in Parquet tables partitioned by day, and each batch reads only the affected days.
"""
