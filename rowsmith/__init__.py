"""rowsmith: batch and streaming table jobs written on Spark's DataFrame API.

The package turns a set of small data-engineering tasks -- customer scoring by
recency, frequency and spend, order-line consolidation, revenue ranking,
record merging, text indexing, sequence analysis and warehouse-to-lake copies --
into parameterised DataFrame operators and whole jobs that Spark plans and runs.

Layout:

* ``rowsmith.sources``   -- readers for the input tables, CSV, JDBC warehouses.
* ``rowsmith.functions`` -- column expressions (date parsing, score buckets, ...).
* ``rowsmith.operators`` -- reusable DataFrame -> DataFrame building blocks.
* ``rowsmith.plans``     -- the jobs: each takes a SparkSession and a folder of
  tables and returns a DataFrame.
* ``rowsmith.streaming`` -- Structured Streaming versions of the jobs.
"""

__version__ = "0.1.0"
