"""eventide: event-time, log and warehouse analytics as Spark DataFrame jobs.

Subpackages
-----------
functions  column expressions (tokenizers, strict number and time parsing,
           JSON payload cutting, UTF-16 length, record formatting)
sources    readers and writers (parquet tables, CSV/JSON/text round trips,
           warehouse tables, partitioned loads, file streams)
operators  DataFrame-to-DataFrame operators (sliding windows and top-N,
           ordered scans over arrival order, lateness, rules, sequences,
           lineage, set differences)
plans      end-to-end jobs over a folder of input tables
streaming  Structured Streaming forms of the jobs
"""

__version__ = "0.1.0"
