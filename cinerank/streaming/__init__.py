"""Structured Streaming jobs over uploaded rating files.

Sources are streaming DataFrames of file rows (path, received_at, body), for
example ``spark.readStream.schema(FILES_SCHEMA).parquet(landing_dir)``.
Progress lives in each query's checkpoint folder, so a stopped query resumes
where it left off; sinks write one folder per micro-batch id and overwrite
it when a batch is replayed, which makes every write exactly-once.
"""
