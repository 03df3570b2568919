"""Streaming jobs that incrementally update tables as files, measurements and corrections arrive."""
