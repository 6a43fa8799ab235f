"""Structured Streaming jobs that incrementally update stored tables.

Reports can arrive months late and corrections weeks late, and none may be dropped, so no job sets a
watermark. Each job stores its table and checkpoint under one folder and resumes from that checkpoint.
"""
