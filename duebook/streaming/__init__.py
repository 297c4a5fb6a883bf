"""Streaming jobs that incrementally update an output table as new files arrive.

Each call processes all available files and returns the output table. Calling again with the same
``target`` and parameters resumes where the last call stopped. Rows can arrive arbitrarily late and
must still be counted, so no job sets a watermark.
"""
