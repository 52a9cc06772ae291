"""Streaming jobs that incrementally update a result table as input files arrive.

Each job processes all available files and then returns its result. A rerun with the same
`output_dir` resumes after the last committed batch. Rows can arrive months late, so there are no
watermarks and late data is never dropped.
"""
