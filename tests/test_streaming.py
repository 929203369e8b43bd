import datetime as dt
import os
import random
import tempfile

from propwise.operators.cleaning import current_listings, quarantine_reasons
from propwise.sources.tables import LISTINGS_SCHEMA, NEWS_SCHEMA, WEATHER_SCHEMA
from propwise.streaming import feeds, listings


def listing_rows(n=400, seed=2):
    rnd = random.Random(seed)
    base = dt.datetime(2024, 1, 1)
    rows = []
    for i in range(n):
        pid = None if rnd.random() < 0.05 else f"P{rnd.randrange(60)}"
        ts = base + dt.timedelta(hours=rnd.randrange(5000))
        price = None if rnd.random() < 0.1 else float(rnd.randrange(1, 100) * 100000)
        size = rnd.choice(["1200 sqft", "n/a", None, "900"])
        rows.append((i, pid, None, "c", "n", "villa", 2.0, 2.0, size, price, None, ts))
    # Exact repeats of earlier records (apart from the id) and a tie on scraped_at.
    rows += [(n + k,) + rows[k][1:] for k in range(20)]
    return rows


def write_files(spark, rows, schema, folder, n_files):
    random.Random(4).shuffle(rows)
    chunk = (len(rows) + n_files - 1) // n_files
    for k in range(n_files):
        spark.createDataFrame(rows[k * chunk:(k + 1) * chunk], schema).coalesce(1).write.parquet(
            os.path.join(folder, f"part{k}"))


def test_upsert_and_quarantine_survive_restart(spark):
    rows = listing_rows()
    base = tempfile.mkdtemp(prefix="stream-")
    src, out_u, out_q = (os.path.join(base, x) for x in ("src", "upsert", "quarantine"))
    os.makedirs(src)
    staging = os.path.join(base, "staging")
    write_files(spark, list(rows), LISTINGS_SCHEMA, staging, 6)
    parts = sorted(os.listdir(staging))
    # First run sees half of the files, the restart sees the rest.
    for k, p in enumerate(parts):
        os.rename(os.path.join(staging, p), os.path.join(src, p))
        if k == 2:
            listings.run_listing_upsert(spark, os.path.join(src, "*"), out_u, max_files_per_trigger=1)
            listings.run_listing_quarantine(spark, os.path.join(src, "*"), out_q, max_files_per_trigger=1)
    listings.run_listing_upsert(spark, os.path.join(src, "*"), out_u, max_files_per_trigger=1)
    listings.run_listing_quarantine(spark, os.path.join(src, "*"), out_q, max_files_per_trigger=1)
    # A rerun with nothing new changes nothing.
    listings.run_listing_upsert(spark, os.path.join(src, "*"), out_u, max_files_per_trigger=1)

    batch = spark.createDataFrame(rows, LISTINGS_SCHEMA)
    got = listings.current_table(spark, out_u)
    want = current_listings(batch)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0

    q = listings.quarantine_table(spark, out_q)
    assert q.exceptAll(quarantine_reasons(batch)).count() == 0
    assert quarantine_reasons(batch).exceptAll(q).count() == 0
    clean = listings.clean_table(spark, out_q)
    assert clean.count() + q.select("listing_id").distinct().count() == len(rows)


def test_latest_weather_and_crime_counts(spark):
    base = tempfile.mkdtemp(prefix="stream-")
    t0 = dt.datetime(2024, 1, 1)
    # Made-up weather deliveries: a late older observation, a redelivery and unusable payloads.
    w = [(1, "Foo", t0, '{"main":{"temp":20.5,"humidity":50},"weather":[{"description":"rain"}]}'),
         (2, " foo", t0 + dt.timedelta(days=2), '{"main":{"temp":28},"weather":[]}'),
         (3, "FOO", t0 + dt.timedelta(days=1), '{"main":{"temp":25,"humidity":40},"weather":[{"description":"x"}]}'),
         (2, " foo", t0 + dt.timedelta(days=2), '{"main":{"temp":28},"weather":[]}'),
         (4, "foo", t0 + dt.timedelta(days=9), '{"cod":"404","message":"city not found"}'),
         (5, "foo", t0 + dt.timedelta(days=9), '{"main":{"temp":30'),
         (6, "bar", t0, '{"main":{"temp":1.0,"humidity":2}}')]
    write_files(spark, w, WEATHER_SCHEMA, os.path.join(base, "w"), 4)
    feeds.run_latest_weather(spark, os.path.join(base, "w", "*"), os.path.join(base, "wo"), max_files_per_trigger=1)
    got = {r.city: (r.obs_id, r.temperature, r.humidity, r.weather)
           for r in feeds.latest_weather_table(spark, os.path.join(base, "wo")).collect()}
    assert got == {"foo": (2, 28.0, None, None), "bar": (6, 1.0, 2.0, None)}

    n = [(1, "A", "x", "2024-05-03T08:15:00Z", "s", "t"), (1, "A", "x", "2024-05-03T08:15:00Z", "s", "t"),
         (2, " a", "X ", "2024-05-03 09:00:00", "s", "t"), (3, "a", None, "2024-05-04T00:00:00Z", "s", "t"),
         (4, "a", None, "N/A", "s", "t"), (5, None, "x", "2024-05-03T00:00:00Z", "s", "t")]
    write_files(spark, n, NEWS_SCHEMA, os.path.join(base, "n"), 3)
    feeds.run_crime_daily_counts(spark, os.path.join(base, "n", "*"), os.path.join(base, "no"), max_files_per_trigger=1)
    got = {(r.city, r.neighborhood, str(r.day)): r.n_articles
           for r in feeds.crime_counts_table(spark, os.path.join(base, "no")).collect()}
    assert got == {("a", "x", "2024-05-03"): 2, ("a", None, "2024-05-04"): 1}
