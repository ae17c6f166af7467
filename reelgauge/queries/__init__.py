"""Predefined queries: functions of ``(spark, data_dir)`` that run an operator or job with its standard settings.

``data_dir`` holds the tables defined in :mod:`reelgauge.sources.tables` and is never written to. Queries that run a job
write to a scratch folder that exists until the Spark application ends; call the job directly to persist its tables.

The ``sql`` folder contains DuckDB SQL reference implementations of the queries, independent of the Spark code.
"""
