"""Indicator jobs over a folder of landed tables.

Inputs: ``indicator_responses`` (one row per API request), ``countries`` and
``indicator_codes`` (the request dimensions). Responses are checked, their
observation arrays parsed, labelled with the request, cleaned and loaded.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators.dedup import latest_per_key
from marketlens.operators.indicators import (clean_observations, coverage, indicator_rows,
                                             label_observations, latest_observations, macro_panel, short_names)
from marketlens.schemas import INDICATOR_COLUMNS
from marketlens.session import fresh_path
from marketlens.sinks.tables import append_table
from marketlens.sources.indicators import (parse_observations, read_countries,
                                           read_indicator_codes, read_responses, response_check)


def indicator_response_check(spark: SparkSession, source: str) -> DataFrame:
    """Per response: request_id, country, indicator_code, accepted."""
    return response_check(read_responses(spark, source))


def indicator_parse(spark: SparkSession, source: str) -> DataFrame:
    """One row per observation of an accepted response."""
    return parse_observations(read_responses(spark, source))


def indicator_label(spark: SparkSession, source: str) -> DataFrame:
    """Observations labelled with the requested country, full code and short name."""
    return label_observations(read_responses(spark, source)).select(
        "request_id", "obs_pos", "date", "value", "country", "indicator_code", "indicator")


def indicator_clean(spark: SparkSession, source: str) -> DataFrame:
    """Labelled observations without NULL or NaN values."""
    labelled = label_observations(read_responses(spark, source))
    return clean_observations(labelled).select("request_id", "obs_pos", "date", "value",
                                               "country", "indicator")


def indicator_union(spark: SparkSession, source: str) -> DataFrame:
    """Bag union of all accepted responses' labelled rows, before cleaning."""
    return indicator_rows(label_observations(read_responses(spark, source)))


def indicator_etl(spark: SparkSession, source: str) -> DataFrame:
    """The cleaned long table: date, value, country, indicator."""
    return indicator_rows(clean_observations(label_observations(read_responses(spark, source))))


def indicator_short_name(spark: SparkSession, source: str) -> DataFrame:
    """Each distinct indicator code with its short name."""
    codes = (read_indicator_codes(spark, source).select("indicator_code")
             .unionByName(read_responses(spark, source).select("indicator_code")))
    return short_names(codes)


def indicator_coverage(spark: SparkSession, source: str) -> DataFrame:
    """Every requested country and code pair with its response counts and outcome."""
    return coverage(read_countries(spark, source), read_indicator_codes(spark, source),
                    read_responses(spark, source))


def indicator_repeatable_load(spark: SparkSession, source: str) -> DataFrame:
    """One value per (country, indicator_code, date), the latest request winning."""
    return latest_observations(label_observations(read_responses(spark, source))).select(
        "country", "indicator_code", "date", "indicator", "value", "request_id")


def country_macro_panel(spark: SparkSession, source: str) -> DataFrame:
    """Consumer prices, GDP and its yearly growth per country and year, to compare the economies behind the markets."""
    return macro_panel(indicator_repeatable_load(spark, source))


def indicator_append(spark: SparkSession, source: str) -> DataFrame:
    """The indicator table after appending this load twice to a new location.

    Shows the append semantics: the table is created on the first write and
    each rerun adds its rows again.
    """
    batch = indicator_etl(spark, source)
    target = fresh_path(spark, "indicator-table")
    append_table(batch, target)
    append_table(batch, target)
    return spark.read.parquet(target).select(*INDICATOR_COLUMNS)


LATEST_TABLE_COLUMNS = ["country", "indicator_code", "date", "indicator", "value", "request_id",
                        "requested_at", "obs_pos"]


def upsert_latest_observations(spark: SparkSession, responses: DataFrame, target: str) -> int:
    """Load responses so that re-runs replace rather than duplicate.

    The table holds one value per (country, indicator_code, date) with the
    request it came from, and keeps ``requested_at`` and ``obs_pos`` so a
    later load compares against stored rows: the latest request, then the
    highest request id, then the later array element wins, whatever the
    order of loads. Missing values never replace stored ones (they are
    dropped before the merge). The merged table becomes a new version beside the
    old ones, and readers take the newest complete version, so a load that dies
    halfway changes nothing. Returns the table's row count.
    """
    candidates = clean_observations(label_observations(responses)).select(*LATEST_TABLE_COLUMNS)
    if newest_version(spark, target):
        candidates = candidates.unionByName(read_latest_observations(spark, target))
    merged = latest_per_key(candidates, ["country", "indicator_code", "date"],
                            ["requested_at", "request_id", "obs_pos"],
                            ["indicator", "value", "request_id", "requested_at", "obs_pos"])
    written = f"{target}/version={time.time_ns() // 1000}"
    merged.select(*LATEST_TABLE_COLUMNS).write.parquet(written)
    return spark.read.parquet(written).count()


def read_latest_observations(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.parquet(newest_version(spark, target)).select(*LATEST_TABLE_COLUMNS)


def newest_version(spark: SparkSession, target: str) -> str | None:
    """Folder of the newest complete version of a table written by ``upsert_latest_observations``."""
    jvm = spark.sparkContext._jvm
    done = jvm.org.apache.hadoop.fs.Path(f"{target}/version=*/_SUCCESS")
    found = done.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(done) or []
    return max((x.getPath().getParent().toString() for x in found), default=None)


def run_indicator_load(spark: SparkSession, responses_path: str, target: str,
                       failures_target: str | None = None, countries_path: str | None = None,
                       codes_path: str | None = None) -> int:
    """Load landed responses into the indicator table (append) and report failed requests.

    ``responses_path`` is a Parquet table of responses. The failure report
    lists the request grid's pairs without a usable response when the
    dimension tables are given, else the failed responses themselves.
    Returns the table's row count after the append. Write errors propagate.
    """
    responses = spark.read.parquet(responses_path)
    rows = indicator_rows(clean_observations(label_observations(responses)))
    append_table(rows, target)
    if failures_target:
        if countries_path and codes_path:
            report = coverage(spark.read.parquet(countries_path), spark.read.parquet(codes_path),
                              responses).where(F.col("outcome") != "ok")
        else:
            report = response_check(responses).where(~F.col("accepted"))
        report.write.mode("overwrite").parquet(failures_target)
    return spark.read.parquet(target).count()
