"""Jobs that prepare text corpora for training language models.

Each module holds one operator with a general interface and the job that
applies it to a folder of landed tables. Work on texts runs in Arrow batches
inside Spark tasks; Spark partitions, shuffles and retries it.
"""
