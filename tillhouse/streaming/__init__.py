"""Structured Streaming jobs that update warehouse tables as bronze files arrive.

Order lines can arrive a year late and be corrected at any time, so no watermark could safely evict per-line
state. That state is therefore stored in warehouse tables, and each micro-batch is an idempotent merge.
"""
