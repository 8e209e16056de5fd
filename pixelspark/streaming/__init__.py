"""Streaming jobs that update results incrementally as files arrive.

Each job is a function ``(spark, data, out)``. It streams its input tables from Parquet directories, processes
all files added since its last run with the same ``out``, and stops. Run it on a schedule. It can safely be
interrupted at any point: replaying a micro-batch after a restart is idempotent. The jobs in `folders` also
take a directory to watch for slide folders of Feather files.
"""
