"""The analytic jobs, one module per subject area.

Each module has two layers: functions from DataFrames to a DataFrame that do
the work, and functions of ``(spark, base)`` that read the raw tables from
folder ``base`` and run one named job.  Reference SQL for DuckDB sits beside
the job it describes, as a module constant ending in ``_SQL``.
"""
