"""Batch jobs.

Most take ``(spark, data_dir, work_dir=None)``, where ``data_dir`` holds the source tables and
``work_dir`` holds a study's persisted stage outputs. A job reuses existing stage outputs, computes
any that are missing and overwrites its own output. Without ``work_dir`` it uses a new scratch
directory.
"""
