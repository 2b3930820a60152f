"""Indicator observations: labelling, cleaning, coverage and repeatable loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.text import indicator_short_name
from marketlens.operators.dedup import latest_per_key
from marketlens.schemas import INDICATOR_COLUMNS
from marketlens.sources.indicators import parse_observations, with_observations


def label_observations(responses: DataFrame) -> DataFrame:
    """Observations of accepted responses labelled with the request.

    ``country`` is the requested country (never the observation's own),
    ``indicator_code`` the requested code in full and ``indicator`` its
    short name. NULL and NaN values stay.
    """
    parsed = parse_observations(responses, keep=["country", "indicator_code", "requested_at"])
    return parsed.withColumn("indicator", indicator_short_name(F.col("indicator_code")))


def has_value(value) -> "F.Column":
    return value.isNotNull() & ~F.isnan(value)


def clean_observations(labelled: DataFrame) -> DataFrame:
    """Drop observations whose value is NULL or NaN; zero and negative values stay."""
    return labelled.where(has_value(F.col("value")))


def indicator_rows(labelled: DataFrame) -> DataFrame:
    """The long indicator table's four columns: date, value, country, indicator."""
    return labelled.select(*INDICATOR_COLUMNS)


def short_names(codes: DataFrame) -> DataFrame:
    """Distinct indicator codes with their short names."""
    return (codes.select("indicator_code").where(F.col("indicator_code").isNotNull()).distinct()
            .withColumn("short_name", indicator_short_name(F.col("indicator_code"))))


def coverage(countries: DataFrame, codes: DataFrame, responses: DataFrame) -> DataFrame:
    """For every requested country and indicator code: responses, accepted ones, outcome.

    The grid is the product of the two request dimensions (countries and
    indicator codes); neither grows with the responses, which are first
    reduced to one count row per pair by a partial aggregation and then
    left-joined onto the grid. Pairs outside the grid are ignored.
    """
    counts = (with_observations(responses)
              .groupBy(F.col("country"), F.col("indicator_code"))
              .agg(F.count(F.lit(1)).alias("responses"),
                   F.count(F.when(F.col("accepted"), F.lit(1))).alias("accepted")))
    grid = (countries.select(F.col("country_code").alias("country")).distinct()
            .crossJoin(codes.select("indicator_code").distinct()))
    joined = grid.join(counts, ["country", "indicator_code"], "left")
    responses_n = F.coalesce(F.col("responses"), F.lit(0)).cast("long")
    accepted_n = F.coalesce(F.col("accepted"), F.lit(0)).cast("long")
    outcome = (F.when(accepted_n > 0, F.lit("ok"))
                .when(responses_n > 0, F.lit("failed"))
                .otherwise(F.lit("missing")))
    return joined.select("country", "indicator_code", responses_n.alias("responses"),
                         accepted_n.alias("accepted"), outcome.alias("outcome"))


def latest_observations(labelled: DataFrame) -> DataFrame:
    """One value per (country, indicator_code, date) for loads that re-runs replace.

    Among cleaned observations, the latest ``requested_at``, then the highest
    request_id, then the later array element wins. Dropped NULL values never
    replace an earlier value.
    """
    cleaned = clean_observations(labelled)
    return latest_per_key(cleaned, ["country", "indicator_code", "date"],
                          ["requested_at", "request_id", "obs_pos"],
                          ["indicator", "value", "request_id"])


#: Codes of yearly consumer price inflation and of gross domestic product in dollars.
CPI_CODE, GDP_CODE = "FP.CPI.TOTL.ZG", "NY.GDP.MKTP.CD"


def macro_panel(latest: DataFrame, cpi_code: str = CPI_CODE, gdp_code: str = GDP_CODE) -> DataFrame:
    """Consumer prices and GDP side by side per country and date, with GDP growth in percent.

    ``latest`` has one value per country, code and date. Growth compares with the
    previous calendar year only: a gap, a zero or a date that is no year gives NULL.
    """
    value = lambda code: F.max(F.when(F.col("indicator_code") == code, F.col("value")))
    panel = (latest.where(F.col("indicator_code").isin(cpi_code, gdp_code)).groupBy("country", "date")
             .agg(value(cpi_code).alias("cpi"), value(gdp_code).alias("gdp"))
             .withColumn("year", F.when(F.col("date").rlike("^[0-9]{4}$"), F.col("date")).cast("int")))
    year_before = Window.partitionBy("country", F.col("year").isNull()).orderBy("year").rangeBetween(-1, -1)
    previous = F.when(F.col("year").isNotNull(), F.max("gdp").over(year_before))
    growth = 100 * (F.col("gdp") / F.nullif(previous, F.lit(0.0)) - 1)
    return panel.select("country", "date", "cpi", "gdp", growth.alias("gdp_growth"))
