"""Streaming jobs that update their results incrementally as files arrive and resume from checkpoints.

Rows may arrive months late and must still be counted, so no job uses a watermark. State therefore
grows with the number of distinct keys; use the RocksDB state store on a cluster.
"""
