"""Streaming jobs that incrementally update tables from hits, edits and reports.

Late data is never dropped, so there is no watermark. The edit and report streams need only a few
values per page and use Spark's state store. A late hit can merge sessions of any age, so the hit
streams keep their state in tables, which they write last. Every write is tagged with its batch ID,
so a batch retried after a restart computes the same changes and skips writes already committed.
"""
