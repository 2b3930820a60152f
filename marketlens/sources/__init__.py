"""Readers and parsers for the landed tables."""

from marketlens.sources.calendar import market_symbols, read_listings, read_markets
from marketlens.sources.indicators import (parse_observations, read_countries,
                                           read_indicator_codes, read_responses, response_check,
                                           with_observations)
from marketlens.sources.quotes import (classify_elements, exploded_quotes, parse_envelopes,
                                       project_ticks, read_quote_records, rejects_from_records,
                                       ticks_from_records)

__all__ = [
    "classify_elements", "exploded_quotes", "market_symbols", "parse_envelopes",
    "parse_observations", "project_ticks", "read_countries", "read_indicator_codes",
    "read_listings", "read_markets", "read_quote_records", "read_responses",
    "rejects_from_records", "response_check", "ticks_from_records", "with_observations",
]
