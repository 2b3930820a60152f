"""DataFrame operators; each takes and returns DataFrames."""
from marketlens.operators.anomalies import (ANY_WINDOW, LAST_WINDOW, score_pairs, score_ticks,
                                            tick_window_pairs, winning_ticks)
from marketlens.operators.dedup import latest_per_key, tick_dedup
from marketlens.operators.indicators import (clean_observations, coverage, indicator_rows,
                                             label_observations, latest_observations, short_names)
from marketlens.operators.sessions import (in_session, session_counts, session_open,
                                           unmapped_symbols, with_calendar)
from marketlens.operators.upsert import (latest_per_symbol, merge_by_key, merge_flags_by_key,
                                         reclock)
from marketlens.operators.windows import assign_windows, tumbling_stats, window_stats

__all__ = [
    "ANY_WINDOW", "LAST_WINDOW", "assign_windows", "clean_observations",
    "coverage", "in_session", "indicator_rows", "label_observations",
    "latest_observations", "latest_per_key", "latest_per_symbol", "merge_by_key",
    "merge_flags_by_key", "reclock", "score_pairs", "score_ticks", "session_counts",
    "session_open", "short_names", "tick_dedup", "tick_window_pairs", "tumbling_stats",
    "unmapped_symbols", "window_stats", "winning_ticks", "with_calendar",
]
