"""Batch jobs. Each takes a Spark session and a data directory, and returns its result.

Jobs that write tables accept `output_dir`. If omitted, the job writes to a new subdirectory of the
shared directory. Rerunning with the same `output_dir` overwrites or resumes the previous run.
"""
