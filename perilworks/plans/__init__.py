"""Runnable jobs: each takes a SparkSession and the input directory and returns its result.

Jobs that write also take a ``store``, which defaults to a new directory under the session's
checkpoint directory. To make changes from earlier jobs visible to a job, pass
``WithChanges(data_dir, store)`` instead of the input directory.
"""
