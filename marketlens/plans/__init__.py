"""End-to-end jobs; each takes (spark, folder of landed tables) and returns a DataFrame."""

from marketlens.plans import indicators, quotes

__all__ = ["indicators", "quotes"]
