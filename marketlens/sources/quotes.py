"""Quote records: envelope parsing, explosion into quotes, ticks and rejects.

A landed record holds one quote-API response as JSON text. Parsing is
permissive: unknown fields are ignored and a field whose JSON value does not
fit its type becomes NULL while the rest of the quote stays. Each element of
the response's ``result`` array yields either a tick or a reject; each record
without elements yields one reject, so no input disappears silently.

Everything here is a narrow (per-row) projection except the removal of
exact record copies, which is one hash aggregation with a map-side partial
step.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

from marketlens.functions.scoring import finite_or_null
from marketlens.functions.time import epoch_to_timestamp
from marketlens.schemas import TICK_COLUMNS, envelope
from marketlens.session import table_path

REJECT_COLUMNS = ["msg_id", "pos", "reason", "error"]

# Reasons a record or quote yields no tick.
UNPARSABLE = "unparsable"    # value is NULL or not a JSON object
NO_ENVELOPE = "no_envelope"  # a JSON object without a quoteResponse object
NO_QUOTES = "no_quotes"      # quoteResponse.result is NULL, missing or empty
NO_SYMBOL = "no_symbol"      # the quote has no symbol
NO_TIME = "no_time"          # the quote's time is NULL, fractional or not a number

#: Records that one task gets where a topic is too large for the session's number of shuffle partitions.
RECORD_SHARE = 100_000


def tasks_for_records(spark: SparkSession, source: str) -> int | None:
    """How many tasks share the ticks of a large topic; None if the session's number will do.

    Spark joins small shuffle partitions, but never splits those of a
    grouping: with a fixed number of them, each grows with the topic.
    """
    tasks = -(-spark.read.parquet(table_path(source, "quote_messages")).count() // RECORD_SHARE)
    return tasks if tasks > int(spark.conf.get("spark.sql.shuffle.partitions")) else None


def read_quote_records(spark: SparkSession, source: str, columns: list[str] | None = None) -> DataFrame:
    """The landed quote topic in folder ``source`` (only the needed columns).

    JSON parsing is the costliest step per record, so a topic whose scan
    yields fewer splits than the cluster has cores (a small table landed as
    one large row group) is first dealt out over the cores. Large tables scan
    in many splits and are left as they are: shuffling raw text would cost
    more than it saves.
    """
    df = spark.read.parquet(table_path(source, "quote_messages"))
    df = df.select(*(columns or ["msg_id", "value"]))
    return spread_small_input(df)


def spread_small_input(df: DataFrame) -> DataFrame:
    """Deal ``df`` out over the cores when its scan has fewer splits than there are cores.

    A round-robin repartition keeps the plan shape of large inputs: the
    parse runs once and the copy-removal exchange after it is shared by
    every consumer of the ticks. Spark sorts rows before a round-robin
    repartition, so a retried task redistributes them the same way.
    """
    try:
        cores = df.sparkSession.sparkContext.defaultParallelism
        splits = df.rdd.getNumPartitions()
    except Exception:  # sessions without RDD access (Spark Connect) plan as they are
        return df
    if splits < cores:
        return df.repartition(cores)
    return df


def parse_envelopes(records: DataFrame, more_fields: list[StructField] | None = None) -> DataFrame:
    """Add ``envelope``: the record's value read with the quote envelope schema.

    ``envelope.quoteResponse`` is NULL for a NULL or blank value (the whole
    envelope is then NULL), for text that is not JSON, and for objects
    without a quoteResponse object. ``error`` holds the JSON text of a
    non-null error value. ``more_fields`` of each quote are read beside the usual ones.
    """
    value = _non_blank(F.col("value"))
    marked = StructType([*envelope(more_fields).fields, StructField("end", IntegerType())])
    response = F.when(is_one_value(F.col("marked"), lambda x: x["end"] == 1), F.get("marked", F.lit(0))["quoteResponse"])
    return (records.withColumn("marked", F.from_json(before_mark(value, '{"end":1}'), ArrayType(marked)))
            .withColumn("envelope", F.when(value.isNotNull(), F.struct(response.alias("quoteResponse"))))
            .drop("marked"))


def before_mark(value: Column, mark: str) -> Column:
    """An array of ``value`` and a mark, which has these two elements only when the text is one JSON value."""
    return F.concat(F.lit("["), value, F.lit(f",{mark}]"))


def is_one_value(parsed: Column, is_mark: Callable[[Column], Column]) -> Column:
    """Whether the parsed text of ``before_mark`` held one JSON value and nothing else; false for NULL."""
    return F.coalesce((F.size(parsed) == 2) & is_mark(F.get(parsed, F.lit(1))), F.lit(False))


def _non_blank(value: Column) -> Column:
    """``value``, or NULL for empty or all-blank text (which holds no JSON value)."""
    return F.when(F.length(F.trim(value)) > 0, value)


def _record_reason(value: Column, quote_response: Column) -> Column:
    """Why a record holds no quote, or NULL when its result array has elements.

    Telling text that is not a JSON object apart from an object without an
    envelope needs a second, schema-free parse; it runs only for the few
    records whose envelope is missing.
    """
    result = quote_response["result"]
    objects = F.from_json(before_mark(_non_blank(value), '{"end":1}'), "array<map<string,string>>")
    is_object = is_one_value(objects, lambda x: x["end"] == "1") & F.get(objects, F.lit(0)).isNotNull()
    return (F.when(value.isNull(), F.lit(UNPARSABLE))
             .when(quote_response.isNull(),
                   F.when(is_object, F.lit(NO_ENVELOPE)).otherwise(F.lit(UNPARSABLE)))
             .when(result.isNull() | (F.size(result) == 0), F.lit(NO_QUOTES)))


def classify_elements(records: DataFrame, keep: list[str] | None = None,
                      whole_numbers: dict[str, str] | None = None) -> DataFrame:
    """One row per result element (``pos`` >= 0) or per element-less record (``pos`` = -1).

    Columns: msg_id, pos, reason (NULL for a tick), error, and the tick
    columns symbol, price, timestamp, timestamp_utc, percent_change, zone,
    plus the record columns named in ``keep`` and, for each column in ``whole_numbers``,
    the quote's field of that name, NULL unless it is a whole number. Exact record
    copies are not yet removed.
    """
    keep, whole_numbers = keep or [], whole_numbers or {}
    parsed = parse_envelopes(records, [StructField(field, LongType()) for field in whole_numbers.values()])
    qr = F.col("envelope.quoteResponse")
    exploded = parsed.select(
        "msg_id", *keep,
        _record_reason(F.col("value"), qr).alias("record_reason"),
        qr["error"].alias("error"),
        F.posexplode_outer(qr["result"]).alias("pos", "quote"),
    )
    q = F.col("quote")
    ts = epoch_to_timestamp(q["regularMarketTime"])
    element_reason = (F.when(q["symbol"].isNull(), F.lit(NO_SYMBOL))
                       .when(ts.isNull(), F.lit(NO_TIME)))
    return exploded.select(
        "msg_id", *keep,
        F.when(F.col("record_reason").isNotNull(), F.lit(-1)).otherwise(F.col("pos")).alias("pos"),
        F.coalesce(F.col("record_reason"), element_reason).alias("reason"),
        "error",
        q["symbol"].alias("symbol"),
        finite_or_null(q["regularMarketPrice"]).alias("price"),
        ts.alias("timestamp"),
        ts.alias("timestamp_utc"),
        q["regularMarketChangePercent"].alias("percent_change"),
        q["exchangeTimezoneName"].alias("zone"),
        *(q[field].alias(column) for column, field in whole_numbers.items()),
    )


def ticks_from_records(records: DataFrame, whole_numbers: dict[str, str] | None = None,
                       tasks: int | None = None) -> DataFrame:
    """Ticks of usable quotes, one per ``(msg_id, pos)``, with ``whole_numbers`` as in ``classify_elements``.

    Records sharing a msg_id are exact copies, so their elements are equal
    rows and ``distinct`` removes them after parsing (a hash aggregation
    with a map-side partial step); re-sent copies carry new ids and stay.
    With ``tasks`` the ticks are first dealt out by id over so many.
    """
    # Ticks have a symbol and a time by construction; saying so lets every
    # consumer's inferred not-NULL filters fold away, so plans that use the
    # ticks twice share one parse and one copy-removal exchange.
    ticks = (classify_elements(records, whole_numbers=whole_numbers)
             .where(F.col("reason").isNull())
             .where(F.col("symbol").isNotNull() & F.col("timestamp").isNotNull()
                    & F.col("timestamp_utc").isNotNull())
             .select(*TICK_COLUMNS, *(whole_numbers or {})))
    return (ticks.repartition(tasks, "msg_id") if tasks else ticks).distinct()


def rejects_from_records(records: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Records and quotes that yield no tick, with the reason and the response error."""
    keep = keep or []
    return (classify_elements(records, keep)
            .where(F.col("reason").isNotNull())
            .select(*REJECT_COLUMNS, *keep)
            .distinct())


def exploded_quotes(records: DataFrame) -> DataFrame:
    """One row per result element: msg_id, pos and the quote struct unchanged.

    An outer explode followed by a filter on the position: a plain explode
    lets the optimizer infer a non-empty-array filter and push it, with a
    second copy of the JSON parse, down to the scan.
    """
    parsed = parse_envelopes(records)
    return (parsed
            .select("msg_id", F.posexplode_outer(F.col("envelope.quoteResponse.result"))
                    .alias("pos", "quote"))
            .where(F.col("pos").isNotNull())
            .distinct())


def project_ticks(quotes: DataFrame) -> DataFrame:
    """Flatten exploded quotes into tick columns under the instant clock.

    Every element stays, including those with a NULL symbol or time.
    """
    q = F.col("quote")
    ts = epoch_to_timestamp(q["regularMarketTime"])
    return quotes.select(
        "msg_id", "pos",
        q["symbol"].alias("symbol"),
        finite_or_null(q["regularMarketPrice"]).alias("price"),
        ts.alias("timestamp"),
        ts.alias("timestamp_utc"),
        q["regularMarketChangePercent"].alias("percent_change"),
    )
