"""Structured Streaming jobs that update warehouse tables as files arrive.

No job uses a watermark, because purchases and profiles can arrive months late and must still count.
"""
