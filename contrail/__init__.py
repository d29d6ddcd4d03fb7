"""contrail: flight reliability analytics on PySpark.

The package turns raw flight records into a typed flight layer, derives schedule,
route and delay features, builds a star schema with reliability scores, serves
reporting views, profiles data quality, and trains and applies arrival-delay
models.  Everything is expressed as DataFrame / Spark SQL / MLlib operations so
that Catalyst plans the work and it scales with the cluster.

Layout:
    functions/  column expressions: schema, lookups, exact rounding, features, measures
    sources/    readers and writers: typed tables, raw CSV, ZIP members, Gold layout
    operators/  DataFrame -> DataFrame transformations grouped by subject
    plans/      runnable jobs that read a folder of tables and return a result
    streaming/  incremental ingestion and latest-version merging
"""

__version__ = "0.1.0"
