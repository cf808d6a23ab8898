"""A deduplicating writer and splittable reader for WARC archives with one gzip member per record.

Tasks open files through pyarrow, so the directory must be on a file system that both pyarrow and
Spark can access: a shared mount, HDFS or an object store.
"""
