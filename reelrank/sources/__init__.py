"""Readers and writers: declared-schema table scans, CSV, JSON messages, models, exports."""
