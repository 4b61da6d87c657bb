"""Structured Streaming jobs that incrementally update tables as sales arrive.

Late-arriving sales are always accepted, so there is no watermark. State is stored on disk in RocksDB, and each
micro-batch reads and writes only the keys it contains.
"""
