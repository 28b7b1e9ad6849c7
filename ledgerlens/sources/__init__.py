"""Readers and writers: table schemas, CSV text, JSON payloads, workbooks, exports."""
