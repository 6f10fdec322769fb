"""Batch jobs and reports that read an input folder and return a DataFrame.

Each takes ``(spark, input_dir)``. Jobs that write output also take ``output_dir``, which defaults to a
new folder under ``spark.checkpoint.dir``.
"""
