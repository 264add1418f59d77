"""Structured Streaming jobs that incrementally update stored tables as input files arrive.

Bank data is corrected months or years later, so no job here sets a watermark and late data is never
dropped. Each module provides ``start``, which takes any streaming DataFrame, and a ``stream_*``
job that reads the files in ``data_dir``. A job processes all available files, ``files_per_batch``
at a time, and returns the stored table; given a trigger interval in ``every`` it keeps running
instead. Either way it resumes from its checkpoint in ``output_dir``.
"""
