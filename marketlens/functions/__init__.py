"""Column expressions used by the operators; all are built-in Spark SQL."""

from marketlens.functions.scoring import anomaly_flag, finite_or_null, price_zscore
from marketlens.functions.time import (add_seconds, duration_seconds, epoch_to_timestamp,
                                       exchange_time_to_utc, floor_to_slide, is_known_zone,
                                       known_zones, local_wall_time, utc_wall_time)

__all__ = [
    "add_seconds", "anomaly_flag", "duration_seconds", "epoch_to_timestamp",
    "exchange_time_to_utc", "finite_or_null", "floor_to_slide",
    "is_known_zone", "known_zones", "local_wall_time", "price_zscore",
    "utc_wall_time",
]
