"""Indicator API responses: acceptance check and observation parsing.

A landed response holds the requested country and indicator code, the HTTP
status and the body text. A usable body is a JSON array whose second element
is the array of observations; page metadata in the first element is ignored.
The body is split into its top-level elements once, and only the
observation element is parsed with the observation schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.schemas import OBSERVATIONS
from marketlens.session import table_path
from marketlens.sources.quotes import before_mark, is_one_value


def read_responses(spark: SparkSession, source: str) -> DataFrame:
    return spark.read.parquet(table_path(source, "indicator_responses"))


def read_countries(spark: SparkSession, source: str) -> DataFrame:
    return spark.read.parquet(table_path(source, "countries"))


def read_indicator_codes(spark: SparkSession, source: str) -> DataFrame:
    return spark.read.parquet(table_path(source, "indicator_codes"))


def with_observations(responses: DataFrame) -> DataFrame:
    """Add ``accepted`` (never NULL) and ``observations`` (NULL unless accepted).

    A response is accepted when its status is 200 and its body is a JSON
    array of more than one element whose second element is an array (an
    empty one counts). The status is checked even when the body parses.
    """
    marked = F.from_json(before_mark(F.col("body"), "1"), "array<variant>")
    second = F.try_variant_get(F.get(marked, F.lit(0)), "$[1]", "array<variant>")
    accepted = F.coalesce((F.col("status") == 200) & second.isNotNull(), F.lit(False)) & is_one_value(
        marked, lambda x: F.try_variant_get(x, "$", "int") == 1)
    observations = F.coalesce(F.from_json(F.get(F.from_json("body", "array<string>"), 1), OBSERVATIONS),
                              F.array().cast(OBSERVATIONS))
    return (responses
            .withColumn("accepted", accepted)
            .withColumn("observations", F.when(F.col("accepted"), observations)))


def response_check(responses: DataFrame) -> DataFrame:
    """request_id, country, indicator_code and whether the response is usable."""
    return with_observations(responses).select("request_id", "country", "indicator_code", "accepted")


def parse_observations(responses: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per observation of each accepted response.

    Columns: request_id, obs_pos (0-based), date (text as given), value
    (double; JSON null gives NULL, NaN stays NaN), obs_country (the
    observation's own country id), plus the response columns in ``keep``.
    """
    keep = keep or []
    checked = with_observations(responses).where(F.col("accepted"))
    exploded = checked.select("request_id", *keep,
                              F.posexplode("observations").alias("obs_pos", "obs"))
    return exploded.select(
        "request_id", *keep,
        F.col("obs_pos").cast("int").alias("obs_pos"),
        F.col("obs.date").alias("date"),
        F.col("obs.value").alias("value"),
        F.col("obs.country.id").alias("obs_country"),
    )
