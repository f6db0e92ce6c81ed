"""Structured Streaming jobs that incrementally update tables as files arrive.

Each job stores its checkpoint and tables in one directory and resumes from there. No job sets a
watermark, because rows can arrive weeks late and must not be dropped.
"""
