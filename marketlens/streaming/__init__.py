"""Structured Streaming sources and jobs."""

from marketlens.streaming.late import arrival_watermarks, late_ticks

__all__ = ["arrival_watermarks", "late_ticks"
           ]
