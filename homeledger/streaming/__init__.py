"""Structured Streaming jobs that process source files as they arrive.

Each job processes all available data and returns its stored result. Rerun with the same output,
it resumes from its checkpoint; given a trigger interval ``every``, such as "5 minutes", it keeps
running. No watermarks are used, because rows may arrive arbitrarily late and must still count.
"""
