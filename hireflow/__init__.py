"""Job-postings analytics on Spark.

Landed API responses are decoded into staging tables with keyed loads
(strict append, insert-if-absent, upsert), the staging tables are conformed
into one unified postings table, and daily reports are computed from it.
HTML listing pages are turned into one row per job card. Every step is a
DataFrame transformation; jobs that write take their paths as arguments.
"""

__version__ = "0.1.0"
