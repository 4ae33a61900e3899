"""Structured Streaming jobs that update results as files arrive in a landing directory.

Each job stores its checkpoint next to its outputs and resumes from it. By default, it processes all available data
and stops, which suits scheduled runs; given a trigger interval (``every``), it keeps running. Filings can arrive up
to two years late and late rows must not be dropped, so none of the jobs uses a watermark.
"""
