"""Structured Streaming jobs that incrementally update tables as files arrive.

Corrections can arrive months late and must still be applied, so no job drops rows with a watermark. State is
stored in keyed Parquet tables alongside the results, and each micro-batch upserts only the affected keys.
"""
