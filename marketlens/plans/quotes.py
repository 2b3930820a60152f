"""Quote jobs over a folder of landed tables.

Each function takes a session and the folder holding the landed tables
(``quote_messages``, ``markets``, ``listings``, ``tick_history``) and returns a
lazy DataFrame; nothing is collected to the driver. Window size, slide and
threshold are parameters with the feed's defaults: 5-minute windows sliding
by 1 minute and a 3-sigma threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.scoring import DEFAULT_THRESHOLD
from marketlens.functions.time import (epoch_to_timestamp, exchange_time_to_utc, is_known_zone,
                                       utc_wall_time)
from marketlens.operators.alerts import feed_health
from marketlens.operators.anomalies import (ANY_WINDOW, LAST_WINDOW, score_pairs, score_ticks,
                                            tick_window_pairs)
from marketlens.operators.dedup import tick_dedup as dedup_ticks
from marketlens.operators.learned import (DEFAULT_K, DEFAULT_MIN_SCALE, deviation_features,
                                          fit_price_model, learned_anomalies)
from marketlens.operators.sessions import in_session, session_counts
from marketlens.operators.sessions import unmapped_symbols as unmapped
from marketlens.operators.windows import DEFAULT_SIZE, DEFAULT_SLIDE, tumbling_stats, window_stats
from marketlens.schemas import TICK_COLUMNS
from marketlens.session import saved, session_time_zone
from marketlens.sinks.messages import encode_quotes
from marketlens.sources.calendar import market_symbols as build_calendar
from marketlens.sources.calendar import read_listings, read_markets
from marketlens.sources.quotes import (exploded_quotes, parse_envelopes, project_ticks,
                                       read_quote_records, rejects_from_records,
                                       tasks_for_records, ticks_from_records)

ZONE_REJECT = "unknown_zone"

#: Tasks that share the ticks of one window, so that a flooded window is split.
SALT_BUCKETS = 8


def _records(spark: SparkSession, source: str) -> DataFrame:
    return read_quote_records(spark, source)


def _calendar(spark: SparkSession, source: str) -> DataFrame:
    return build_calendar(read_markets(spark, source), read_listings(spark, source))


# Parsing -------------------------------------------------------------------

def quote_ticks(spark: SparkSession, source: str) -> DataFrame:
    """One tick per usable quote of the landed topic (key: msg_id, pos)."""
    return ticks_from_records(_records(spark, source), tasks=tasks_for_records(spark, source))


def rejected_quotes(spark: SparkSession, source: str) -> DataFrame:
    """Every record and quote that yields no tick, with the reason (key: msg_id, pos)."""
    return rejects_from_records(_records(spark, source))


def quote_parse(spark: SparkSession, source: str) -> DataFrame:
    """One row per record: msg_id and the parsed envelope."""
    return parse_envelopes(_records(spark, source)).select("msg_id", "envelope").distinct()


def quote_explode(spark: SparkSession, source: str) -> DataFrame:
    """One row per quote element: msg_id, pos and the quote struct."""
    return exploded_quotes(_records(spark, source))


def tick_project(spark: SparkSession, source: str) -> DataFrame:
    """Every quote element flattened to tick columns, NULL symbols and times included."""
    return project_ticks(exploded_quotes(_records(spark, source)))


def epoch_to_timestamp_job(spark: SparkSession, source: str) -> DataFrame:
    """Each quote's epoch seconds and the instant they name."""
    quotes = exploded_quotes(_records(spark, source))
    epoch = F.col("quote.regularMarketTime")
    return quotes.select("msg_id", "pos", epoch.alias("epoch_seconds"),
                         epoch_to_timestamp(epoch).alias("timestamp"))


def exchange_time_to_utc_job(spark: SparkSession, source: str) -> DataFrame:
    """Quote times shifted as if their UTC reading were exchange-local wall time."""
    quotes = exploded_quotes(_records(spark, source))
    ts = epoch_to_timestamp(F.col("quote.regularMarketTime"))
    zone = F.col("quote.exchangeTimezoneName")
    return (quotes.select("msg_id", "pos", ts.alias("timestamp"), zone.alias("zone"))
            .where(F.col("timestamp").isNotNull())
            .withColumn("timestamp_utc", exchange_time_to_utc(F.col("timestamp"), F.col("zone"))))


def quote_publish(spark: SparkSession, source: str) -> DataFrame:
    """Every tick re-encoded as a keyed one-quote envelope message."""
    return encode_quotes(quote_ticks(spark, source))


# Windows and scoring -------------------------------------------------------

def sliding_price_stats(spark: SparkSession, source: str, size=DEFAULT_SIZE,
                        slide=DEFAULT_SLIDE) -> DataFrame:
    """Per symbol and sliding window: mean and sample deviation of price."""
    return window_stats(quote_ticks(spark, source), size, slide, tasks=tasks_for_records(spark, source))


def tumbling_price_stats(spark: SparkSession, source: str, size=DEFAULT_SIZE) -> DataFrame:
    """Per symbol and non-overlapping window: price mean, sample deviation and tick count."""
    return tumbling_stats(quote_ticks(spark, source), size, tasks=tasks_for_records(spark, source))


def tick_window_join(spark: SparkSession, source: str, size=DEFAULT_SIZE,
                     slide=DEFAULT_SLIDE) -> DataFrame:
    """Each tick paired with the statistics of every window holding it."""
    ticks = quote_ticks(spark, source)
    stats = window_stats(ticks, size, slide, tasks=tasks_for_records(spark, source))
    return tick_window_pairs(ticks, size, slide, stats, salt_buckets=SALT_BUCKETS)


def price_zscore(spark: SparkSession, source: str, size=DEFAULT_SIZE,
                 slide=DEFAULT_SLIDE) -> DataFrame:
    """Z-score of each tick in each window holding it."""
    pairs = score_pairs(tick_window_join(spark, source, size, slide))
    return pairs.select("msg_id", "pos", "window_start", "z_score")


def anomaly_flag(spark: SparkSession, source: str, size=DEFAULT_SIZE, slide=DEFAULT_SLIDE,
                 threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Each tick-window score with its anomaly flag."""
    pairs = score_pairs(tick_window_join(spark, source, size, slide), threshold)
    return pairs.select("msg_id", "pos", "window_start", "z_score", "is_anomaly")


def tick_dedup(spark: SparkSession, source: str) -> DataFrame:
    """One tick per (symbol, timestamp): the latest-arrived copy."""
    return dedup_ticks(quote_ticks(spark, source))


def quote_anomalies(spark: SparkSession, source: str, size=DEFAULT_SIZE, slide=DEFAULT_SLIDE,
                    threshold: float = DEFAULT_THRESHOLD, verdict: str = LAST_WINDOW) -> DataFrame:
    """Scored ticks: one verdict per (symbol, timestamp) from its last window."""
    return score_ticks(quote_ticks(spark, source), size, slide, threshold, verdict,
                       tasks=tasks_for_records(spark, source))


def quote_anomalies_any_verdict(spark: SparkSession, source: str, size=DEFAULT_SIZE,
                                slide=DEFAULT_SLIDE,
                                threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Scored ticks flagged when any window holding the winning tick flags it."""
    return score_ticks(quote_ticks(spark, source), size, slide, threshold, ANY_WINDOW,
                       tasks=tasks_for_records(spark, source))


def exchange_local_ticks(ticks: DataFrame) -> DataFrame:
    """Ticks whose event time is shifted by the exchange offset; unknown zones left out.

    The shifted time is never NULL for a known zone; saying so keeps the
    not-NULL filters inferred by the scoring plan's branches identical, so
    they share one parse.
    """
    return (ticks.where(is_known_zone(F.col("zone")))
            .withColumn("timestamp_utc", exchange_time_to_utc(F.col("timestamp"), F.col("zone")))
            .where(F.col("timestamp_utc").isNotNull()))


def zone_rejects(ticks: DataFrame) -> DataFrame:
    """Ticks the exchange-local clock cannot place: NULL or unknown zone."""
    return (ticks.where(~is_known_zone(F.col("zone")))
            .select("msg_id", "pos", F.lit(ZONE_REJECT).alias("reason"), "zone"))


def quote_anomalies_exchange_local(spark: SparkSession, source: str, size=DEFAULT_SIZE,
                                   slide=DEFAULT_SLIDE,
                                   threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Scoring under the exchange-local clock, for parity with feeds that encode local time."""
    ticks = exchange_local_ticks(quote_ticks(spark, source))
    return score_ticks(ticks, size, slide, threshold, LAST_WINDOW,
                       tasks=tasks_for_records(spark, source))


# Sessions ------------------------------------------------------------------

def market_symbols(spark: SparkSession, source: str) -> DataFrame:
    """The symbol calendar: symbol, market, timezone, start_hour, end_hour."""
    return _calendar(spark, source)


def gated_ticks(spark: SparkSession, source: str) -> DataFrame:
    """Ticks of known symbols inside their market's session, with calendar columns."""
    return in_session(quote_ticks(spark, source), _calendar(spark, source))


def market_session_filter(spark: SparkSession, source: str) -> DataFrame:
    """In-session ticks: msg_id, pos, symbol, market, timestamp, local_time."""
    return gated_ticks(spark, source).select("msg_id", "pos", "symbol", "market", "timestamp",
                                             "local_time")


def market_session_counts(spark: SparkSession, source: str) -> DataFrame:
    """Per market and local day: ticks received and ticks inside the session."""
    return session_counts(quote_ticks(spark, source), _calendar(spark, source))


def unmapped_symbols(spark: SparkSession, source: str) -> DataFrame:
    """Quoted symbols without a market, with tick counts and first and last times."""
    return unmapped(quote_ticks(spark, source), _calendar(spark, source))


def session_gated_feed(spark: SparkSession, source: str) -> DataFrame:
    """In-session ticks as keyed envelope messages carrying the market's zone."""
    return encode_quotes(gated_ticks(spark, source), zone_col="timezone")


def session_quote_anomalies(spark: SparkSession, source: str, size=DEFAULT_SIZE,
                            slide=DEFAULT_SLIDE,
                            threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Scoring over in-session ticks only, the feed's original end-to-end flow."""
    ticks = gated_ticks(spark, source).select(*TICK_COLUMNS)
    return score_ticks(ticks, size, slide, threshold, LAST_WINDOW,
                       tasks=tasks_for_records(spark, source))


# Learned detection ---------------------------------------------------------

def ml_price_anomaly(spark: SparkSession, source: str, k: float = DEFAULT_K,
                     min_scale: float = DEFAULT_MIN_SCALE) -> DataFrame:
    """Scored ticks flagged by a per-symbol model learned from the load's own ticks.

    One row per (symbol, timestamp) with the winning tick's values, its log
    deviation from the rest of its verdict window, the robust score and the
    flag.
    """
    return learned_anomalies(quote_ticks(spark, source), k=k, min_scale=min_scale)


def exchange_local_rejects(spark: SparkSession, source: str) -> DataFrame:
    """Ticks the exchange-local clock leaves out: NULL or unknown zone, with the reason."""
    return zone_rejects(quote_ticks(spark, source))


def price_model(spark: SparkSession, source: str) -> DataFrame:
    """The learned per-symbol deviation model: symbol, center, scale, training_ticks."""
    return fit_price_model(saved(deviation_features(quote_ticks(spark, source)), "price-deviations"))


def symbol_feed_health(spark: SparkSession, source: str) -> DataFrame:
    """Feed quality per symbol and UTC day: ticks, quote seconds, repeats, NULL prices."""
    return feed_health(quote_ticks(spark, source))


def reject_summary(spark: SparkSession, source: str) -> DataFrame:
    """Quarantine watch: per UTC arrival day and reason, rejected rows and distinct records.

    The broker arrival time rides along the parse, so no join back to the
    records is needed; both counts come from partial aggregations.
    """
    records = read_quote_records(spark, source, ["msg_id", "value", "kafka_ts"])
    rejects = rejects_from_records(records, keep=["kafka_ts"])
    tz = session_time_zone(spark)
    day = F.to_date(utc_wall_time(F.col("kafka_ts"), tz)).alias("arrival_day")
    per_record = (rejects.select(day, "reason", "msg_id")
                  .groupBy("arrival_day", "reason", "msg_id").agg(F.count(F.lit(1)).alias("n")))
    return (per_record.groupBy("arrival_day", "reason")
            .agg(F.sum("n").alias("rejects"), F.count(F.lit(1)).alias("records")))
