"""studyloom: a Spark-native ETL and analytics toolkit for clinical study registry exports.

The package loads raw registry exports into a staging table, cleans and deduplicates
them into a curated star model (studies, three term dimensions with their bridge
tables, and outcomes), checks the model's integrity before publishing it, and answers
reports over it.  Everything is expressed with the DataFrame API so that Catalyst
plans the work and it scales out with the cluster.

Layout:
    functions/  column expressions: cleaning rules, dates, keys, term lists
    sources/    readers and writers: CSV exports, staging, change feed, warehouse
    operators/  reusable table operators: dense ids, connected components, LSH, calendars
    plans/      the jobs: curated model, reports, quality checks, change handling
    streaming/  Structured Streaming jobs: file ingest and change-feed processing
"""

__version__ = "0.1.0"
