"""Batch jobs, organized by domain.

Each job takes `(spark, data_dir)`, where `data_dir` contains a snapshot or a store, and returns a
DataFrame. Jobs that write also take `store_dir`, the target store. If it is omitted, the job
creates a new store in the shared directory, so the input is only modified on request.
"""
