import os
import tempfile
import threading

import pytest
from pyspark.sql import functions as F

from propwise.operators.cleaning import MissingColumnsError
from propwise.sources.csv_files import ingest_listings_csv, read_listings_csv, write_listings_csv
from propwise.sources.stages import built_once, current_version, old_versions, read_stage, side_by_side, write_stage
from propwise.sources.tables import LISTINGS_SCHEMA, read_table


def tricky_rows(spark):
    import datetime as dt
    ts = dt.datetime(2024, 1, 2, 3, 4, 5, 123456)
    rows = [
        (1, None, "", "  Varunapur \n", '5 "Lake" View, Phase II', "\tvilla ", 3.0, None,
         "1,200 sqft", 1.5e7, "", ts),
        (2, "P2", None, "", " x ", None, None, 0.0, None, None, None, ts),
        (3, "P3", "a\r\nb", "Äé ", "", "", 1e-3, 2.0, " ", 0.1 + 0.2, "Mar 5, 2024", ts),
    ]
    return spark.createDataFrame(rows + [(4,) + rows[0][1:]], LISTINGS_SCHEMA)


def test_csv_round_trip_is_lossless(spark, data_root):
    src = read_table(spark, os.path.join(data_root, "odd"), "listings_raw").unionByName(tricky_rows(spark))
    out = os.path.join(tempfile.mkdtemp(prefix="csv-"), "listings")
    write_listings_csv(src, out)
    back = read_listings_csv(spark, out)
    assert back.count() == src.count()
    assert back.exceptAll(src).count() == 0
    assert src.exceptAll(back).count() == 0


def test_ingest_normalizes_header_and_checks_columns(spark):
    src = tricky_rows(spark)
    base = tempfile.mkdtemp(prefix="ingest-")
    untidy = src.toDF(*[f"  {c.upper()} " for c in src.columns])
    write_listings_csv(untidy, os.path.join(base, "ok"))
    got = ingest_listings_csv(spark, os.path.join(base, "ok"))
    assert got.columns == LISTINGS_SCHEMA.fieldNames()
    assert got.exceptAll(src).count() == 0 and src.exceptAll(got).count() == 0

    write_listings_csv(src.drop("price", "city"), os.path.join(base, "bad"))
    with pytest.raises(MissingColumnsError, match="price, .*city"):
        ingest_listings_csv(spark, os.path.join(base, "bad"))


def test_unparseable_fields_become_null(spark):
    base = tempfile.mkdtemp(prefix="ingest-")
    path = os.path.join(base, "x.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write("Price,SIZE ,neighborhood,city,beds,listing_id\n")
        f.write("12x,100 sqft,A,B,two,7\n")
    got = ingest_listings_csv(spark, base).collect()[0]
    assert got.price is None and got.beds is None and got.size == "100 sqft" and got.listing_id == 7


def test_each_file_is_read_by_its_own_header(spark):
    base = tempfile.mkdtemp(prefix="ingest-")
    files = {"a.csv": "price,size,neighborhood,city\n10,100 sqft,Lake View,Varunapur\n",
             "b.csv": "City , NEIGHBORHOOD,Size,Price\nPuram,Hill,50 sqft,20\n"}
    for name, text in files.items():
        with open(os.path.join(base, name), "w", encoding="utf-8") as f:
            f.write(text)
    got = {(r.price, r["size"], r.neighborhood, r.city) for r in ingest_listings_csv(spark, base).collect()}
    assert got == {(10.0, "100 sqft", "Lake View", "Varunapur"), (20.0, "50 sqft", "Hill", "Puram")}

    with open(os.path.join(base, "c.csv"), "w", encoding="utf-8") as f:
        f.write("size,neighborhood\n70 sqft,Hill\n")
    with pytest.raises(MissingColumnsError, match="price, .*city"):
        ingest_listings_csv(spark, base)


def test_partitioned_stage_keeps_blank_and_null_text(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="stage-"), "cities")
    rows = [(1, ""), (2, None), (3, "Puram"), (4, "007")]
    write_stage(spark.createDataFrame(rows, "id long, city string"), path, partition_by=["city"])
    assert sorted(map(tuple, read_stage(spark, path).select("id", "city").collect())) == rows


def test_readers_find_whole_stages(spark, tmp_path):
    """A failed write leaves the current version, and a reader of the old one isn't disturbed."""
    path = str(tmp_path / "stage")
    with pytest.raises(FileNotFoundError):
        read_stage(spark, path)
    write_stage(spark.range(3), path)
    before = read_stage(spark, path)
    with pytest.raises(Exception, match="made up"):
        write_stage(spark.range(9).select(F.when(F.col("id") == 8, F.raise_error(F.lit("made up"))).otherwise(F.lit(1)).alias("id")), path)
    assert read_stage(spark, path).count() == 3
    write_stage(spark.range(5), path)
    assert (before.count(), read_stage(spark, path).count()) == (3, 5)
    assert len(old_versions(spark, path)) == 2 and current_version(spark, path) not in old_versions(spark, path)


def test_builds_follow_their_inputs(spark, tmp_path):
    """Stored results are found again until an input is written anew, in another session as well."""
    source, built = str(tmp_path / "in"), []

    def build(folder):
        built.append(folder)
        spark.range(len(built)).write.parquet(folder)
    spark.range(3).write.parquet(source)
    first = built_once(spark, "made_up", [source], build)
    assert built_once(spark.newSession(), "made_up", [source], build) == first and built == [first]
    spark.range(4).write.mode("overwrite").parquet(source)
    assert built_once(spark, "made_up", [source], build) == built[1] != first


def test_independent_steps_run_side_by_side(spark):
    """Each step waits for the other, so one after the other would end in an error."""
    both = threading.Barrier(2, timeout=30)

    def count(n):
        both.wait()
        return spark.range(n).count()
    assert side_by_side(spark, lambda: count(5), lambda: count(6)) == [5, 6]
