"""Streaming jobs that incrementally update a table as files arrive in the source folder.

These tables accept arbitrarily late data, so a watermark could never evict any state. State is
therefore stored in partitioned warehouse tables instead of on the executors, and each micro-batch
rewrites only the affected partitions.

A job processes all available input and returns its table. Rerunning it with the same warehouse
resumes from the checkpoint. Set ``every`` to a trigger interval, such as "5 minutes", to keep the
job running.
"""
