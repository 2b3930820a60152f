import datetime as dt
import json
import math

from marketlens.operators.indicators import (clean_observations, coverage, indicator_rows,
                                             label_observations, latest_observations, short_names)
from marketlens.sources.indicators import parse_observations, response_check

SCHEMA = ("request_id bigint, country string, indicator_code string, requested_at timestamp, "
          "status int, body string")
META = {"page": 1, "pages": 1, "per_page": 50, "total": 2}


def obs(date, value, country="XX"):
    return {"indicator": {"id": "FP.CPI.TOTL.ZG", "value": "CPI"}, "country": {"id": country},
            "countryiso3code": "XXX", "date": date, "value": value}


def body(*observations):
    return json.dumps([META, list(observations)])


# Made-up API responses for the test, including broken ones.
def responses(spark):
    t = dt.datetime(2024, 1, 1)
    rows = [
        (1, "US", "FP.CPI.TOTL.ZG", t, 200, body(obs("2024", 5000), obs("2023", 4500))),
        (2, "US", "NY.GDP.MKTP.CD", t, 500, body(obs("2024", 1.0))),
        (3, "CN", "NY.GDP.MKTP.CD", t, 200, json.dumps([{"message": [{"id": "120"}]}])),
        (4, "CN", "FP.CPI.TOTL.ZG", t, 200, "<html>unavailable</html>"),
        (5, "DE", "FP.CPI.TOTL.ZG", t, 200, "[{}, null]"),
        (6, "DE", "NY.GDP.MKTP.CD", t, 200,
         body(obs("2020", 0.0), obs("2021", -1.5), obs("2022", None), obs("2023", float("nan")))),
        (7, "JP", "FP.CPI.TOTL.ZG", t, 200, body(obs("2024", 3.0, country="IN"))),
        (8, "JP", "FP.CPI.TOTL.ZG", t, 200, body(obs("2024", 3.0, country="IN"))),
        (9, "IN", "SPLITLESS", t, 200, body(obs("2019", 7.0))),
        (10, "IN", "FP.CPI.TOTL.ZG", t, None, body(obs("2019", 7.0))),
        (11, "IN", "NY.GDP.MKTP.CD", t, 200, None),
        (12, "US", "FP.CPI.TOTL.ZG", t, 200, json.dumps([META, []])),
        (13, "US", "FP.CPI.TOTL.ZG", t, 200, json.dumps([META, None])),
    ]
    return spark.createDataFrame(rows, SCHEMA)


def test_response_check(spark):
    got = {r.request_id: r.accepted for r in response_check(responses(spark)).collect()}
    assert got == {1: True, 2: False, 3: False, 4: False, 5: False, 6: True, 7: True, 8: True,
                   9: True, 10: False, 11: False, 12: True, 13: False}


def test_parse_label_clean(spark):
    parsed = parse_observations(responses(spark)).collect()
    assert len(parsed) == 2 + 4 + 1 + 1 + 1
    labelled = {(r.request_id, r.obs_pos): r for r in label_observations(responses(spark)).collect()}
    assert labelled[(7, 0)].country == "JP"  # the requested country wins
    assert labelled[(1, 0)].indicator == "CPI" and labelled[(6, 0)].indicator == "GDP"
    assert labelled[(9, 0)].indicator is None
    assert math.isnan(labelled[(6, 3)].value)
    cleaned = {(r.request_id, r.obs_pos): r.value
               for r in clean_observations(label_observations(responses(spark))).collect()}
    assert cleaned[(6, 0)] == 0.0 and cleaned[(6, 1)] == -1.5
    assert (6, 2) not in cleaned and (6, 3) not in cleaned
    rows = indicator_rows(clean_observations(label_observations(responses(spark))))
    assert rows.columns == ["date", "value", "country", "indicator"]
    # Repeated responses both contribute.
    assert sum(1 for r in rows.collect() if r.country == "JP") == 2


def test_no_accepted_response_gives_an_empty_typed_frame(spark):
    empty = responses(spark).where("request_id = 2")
    rows = indicator_rows(clean_observations(label_observations(empty)))
    assert rows.count() == 0 and rows.columns == ["date", "value", "country", "indicator"]


def test_coverage(spark):
    countries = spark.createDataFrame([("US",), ("CN",), ("FR",)], "country_code string")
    codes = spark.createDataFrame([("FP.CPI.TOTL.ZG",), ("NY.GDP.MKTP.CD",)], "indicator_code string")
    got = {(r.country, r.indicator_code): (r.responses, r.accepted, r.outcome)
           for r in coverage(countries, codes, responses(spark)).collect()}
    assert got == {("US", "FP.CPI.TOTL.ZG"): (3, 2, "ok"), ("US", "NY.GDP.MKTP.CD"): (1, 0, "failed"),
                   ("CN", "FP.CPI.TOTL.ZG"): (1, 0, "failed"), ("CN", "NY.GDP.MKTP.CD"): (1, 0, "failed"),
                   ("FR", "FP.CPI.TOTL.ZG"): (0, 0, "missing"), ("FR", "NY.GDP.MKTP.CD"): (0, 0, "missing")}


def test_repeatable_load_latest_request_wins(spark):
    t = dt.datetime(2024, 1, 1)
    rows = [(1, "US", "FP.CPI.TOTL.ZG", t, 200, body(obs("2024", 1.0), obs("2023", 2.0))),
            (2, "US", "FP.CPI.TOTL.ZG", t + dt.timedelta(days=1), 200,
             body(obs("2024", 1.5), obs("2023", None))),
            (3, "US", "FP.CPI.CORE.ZX", t, 200, body(obs("2024", 9.0)))]
    df = spark.createDataFrame(rows, SCHEMA)
    got = {(r.indicator_code, r.date): (r.indicator, r.value, r.request_id)
           for r in latest_observations(label_observations(df)).collect()}
    assert got == {("FP.CPI.TOTL.ZG", "2024"): ("CPI", 1.5, 2), ("FP.CPI.TOTL.ZG", "2023"): ("CPI", 2.0, 1),
                   ("FP.CPI.CORE.ZX", "2024"): ("CPI", 9.0, 3)}
    again = latest_observations(label_observations(df.unionByName(df).repartition(3)))
    assert sorted(map(tuple, again.collect()), key=repr) == sorted(
        map(tuple, latest_observations(label_observations(df)).collect()), key=repr)


def test_short_names(spark):
    codes = spark.createDataFrame([("NY.GDP.MKTP.CD",), ("NY.GDP.MKTP.CD",), ("SPLITLESS",)],
                                  "indicator_code string")
    got = {r.indicator_code: r.short_name for r in short_names(codes).collect()}
    assert got == {"NY.GDP.MKTP.CD": "GDP", "SPLITLESS": None}


def test_repeatable_load_into_a_table_is_order_independent(spark, scratch):
    from marketlens.plans.indicators import read_latest_observations, upsert_latest_observations
    t = dt.datetime(2024, 1, 1)
    old = spark.createDataFrame([(1, "US", "FP.CPI.TOTL.ZG", t, 200, body(obs("2024", 1.0), obs("2023", 2.0)))],
                                SCHEMA)
    new = spark.createDataFrame([(2, "US", "FP.CPI.TOTL.ZG", t + dt.timedelta(days=1), 200,
                                  body(obs("2024", 1.5), obs("2023", None)))], SCHEMA)

    def load(order, path):
        for batch in order:
            upsert_latest_observations(spark, batch, path)
        return sorted((r.date, r.value, r.request_id) for r in read_latest_observations(spark, path).collect())

    forward = load([old, new], f"{scratch}/a")
    backward = load([new, old], f"{scratch}/b")
    twice = load([old, new, new, old], f"{scratch}/c")
    assert forward == backward == twice == [("2023", 2.0, 1), ("2024", 1.5, 2)]
