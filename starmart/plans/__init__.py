"""The incident model's reports and jobs.

Modules ending in ``_jobs`` hold one function per job, each taking
``(spark, data_dir)`` where ``data_dir`` is a folder of Parquet tables.
"""
