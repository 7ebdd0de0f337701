"""Structured Streaming jobs that incrementally process files as they are added to a table.

Each job processes the available files, stops, and returns its output table. Rerunning it with the
same `store_dir` resumes from its checkpoint and reads only new files.
"""
