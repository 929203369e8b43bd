import datetime as dt

from propwise.operators.weather import decode_weather, latest_weather_by_city, weather_label, weather_observations
from pyspark.sql import functions as F


def test_payload_decoding(spark):
    t = dt.datetime(2024, 1, 1)
    # Made-up payloads in the shape of a weather service reply, some malformed.
    payloads = {
        1: '{"main":{"temp":"abc","humidity":5},"weather":[{"description":"x"}]}',
        2: '{"main":{"temp":"NaN"}}',
        3: '{"main":{"humidity":5}, "weather":{"description":"y"}}',
        4: '{"main":{"temp":12}, "weather":[{"description":null}]}',
        6: '{"main":{"temp":1.5',
        7: '[1]',
        8: '{"cod":"404","message":"city not found"}',
        9: '{"main":{}}',
        10: '{"main":{"temp":25.53,"humidity":74},"weather":[{"description":"Light Rain"},{"description":"z"}]}',
    }
    df = spark.createDataFrame([(k, "a", t, v) for k, v in payloads.items()],
                               "obs_id long, city string, observed_at timestamp_ntz, payload string")
    got = {r.obs_id: (r.temperature, r.humidity, r.description, r.problem) for r in decode_weather(df).collect()}
    assert got[1] == (None, 5.0, "x", None)
    assert got[2] == (None, None, None, None)
    assert got[3] == (None, 5.0, None, None)
    assert got[4] == (12.0, None, None, None)
    assert got[6][3] is not None and got[7][3] is not None
    assert got[8][3] == "no_main" and got[9][3] == "no_main"
    assert got[10] == (25.53, 74.0, "Light Rain", None)


def test_latest_and_label(spark):
    t = dt.datetime(2024, 1, 1)
    rows = [(1, " Varunapur ", t, '{"main":{"temp":28},"weather":[{"description":"LIGHT rain"}]}'),
            (2, "VARUNAPUR", t, '{"main":{"temp":27.41},"weather":[{"description":"mist"}]}'),
            (2, "VARUNAPUR", t, '{"main":{"temp":27.41},"weather":[{"description":"mist"}]}'),
            (3, "varunapur", t - dt.timedelta(days=1), '{"main":{"temp":1}}'),
            (4, "nilgaon", t, '{"main":{"temp":30}}')]
    df = spark.createDataFrame(rows, "obs_id long, city string, observed_at timestamp_ntz, payload string")
    latest = latest_weather_by_city(weather_observations(df))
    got = {r.city: (r.obs_id, weather_label(F.lit(r.temperature), F.lit(r.weather)))
           for r in latest.collect()}
    assert {k: v[0] for k, v in got.items()} == {"varunapur": 2, "nilgaon": 4}
    labels = latest.select("city", weather_label(F.col("temperature"), F.col("weather")).alias("l"))
    assert {r.city: r.l for r in labels.collect()} == {"varunapur": "27.41°C, Mist",
                                                       "nilgaon": "Weather data not available"}
