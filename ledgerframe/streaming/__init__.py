"""Structured Streaming jobs over arriving log files, received files and stays.

Every job reads its source with ``spark.readStream`` and a declared schema,
keeps progress in a checkpoint location, and writes through ``foreachBatch``
into a sink folder partitioned by micro-batch id. A replayed micro-batch
overwrites exactly its own partition, so a restart after a stop neither loses
nor repeats output.
"""
