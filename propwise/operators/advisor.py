"""Advisor questions answered from the serving listings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propwise.operators.market import city_price_summary, top_cities, typical_features


def classify_questions(questions: DataFrame) -> DataFrame:
    """max / min / summary price questions, trend questions, or other."""
    t = F.lower(F.col("text"))
    price = t.contains("price") | t.contains("cost") | t.contains("₹")
    intent = (F.when(price & (t.contains("max") | t.contains("highest")), "max")
               .when(price & (t.contains("min") | t.contains("lowest")), "min")
               .when(price, "summary")
               .when(t.contains("trend"), "trend")
               .otherwise("other"))
    return questions.select("question_id", F.coalesce(intent, F.lit("other")).alias("intent"))


#: Letters of a city name that questions are searched for before the whole name is.
HEAD = 4


def match_city_mentions(questions: DataFrame, serving: DataFrame) -> DataFrame:
    """The known city each question mentions; the one listed first wins.

    Known cities are one row per city with its first listing id. The different
    sequences of ``HEAD`` letters of each question are joined to the first letters
    of the names, and only questions and cities that meet there are compared
    in full, so neither side has to fit in memory. A blank city name is part of every text.
    """
    cities = (serving.where(F.col("city").isNotNull()).groupBy(F.col("city").alias("_city"))
              .agg(F.min("listing_id").alias("_first")).withColumn("_lc", F.lower("_city")).withColumn("_head", F.substring("_lc", 1, HEAD)))
    # One row: which lengths the names' heads have.
    lengths = cities.agg(F.collect_set(F.length("_head")).alias("_lengths"))
    q = questions.select("question_id", F.lower(F.col("text")).alias("_t"))
    parts = [F.when(F.array_contains("_lengths", n), F.regexp_extract_all("_t", F.lit(f"(?s)(?=(.{{{n}}}))"), 1)).otherwise(F.array())
             for n in range(HEAD + 1)]
    heads = (q.where(F.col("_t").isNotNull()).join(F.broadcast(lengths))
             .select("question_id", F.explode(F.array_distinct(F.flatten(F.array(*parts)))).alias("_head")))
    met = heads.join(cities, "_head").select("question_id", "_city", "_lc", "_first")
    found = met.join(q, "question_id").where(F.col("_t").contains(F.col("_lc"))).groupBy("question_id").agg(F.min_by("_city", "_first").alias("city"))
    return q.select("question_id").join(found, "question_id", "left")


def _money(c):
    return F.format_number(c, 0)


def _one(c):
    return F.format_number(c, 1)


def answer_questions(questions: DataFrame, serving: DataFrame) -> DataFrame:
    """Intent, city, figures and an answer text for each question."""
    intents = classify_questions(questions)
    mentions = match_city_mentions(questions, serving)
    summary = city_price_summary(serving).drop("n_listings")
    typical = typical_features(serving).drop("n_similar")
    top = top_cities(serving)
    top_list = top.agg(F.sort_array(F.collect_list(F.struct("position", "city"))).alias("_t")).select(
        F.transform("_t", lambda s: s["city"]).alias("top_cities"))

    q = intents.join(mentions, "question_id", "left")
    is_price = F.col("intent").isin("max", "min", "summary")
    q = q.withColumn("intent", F.when(is_price & F.col("city").isNull(), F.lit("no_city"))
                     .otherwise(F.col("intent")))
    q = q.withColumn("city", F.when(F.col("intent").isin("max", "min", "summary"), F.col("city")))
    s = summary.withColumnRenamed("city", "_sc")
    q = q.join(s, (q["city"] == s["_sc"]) & (q["intent"] == "summary"), "left").drop("_sc")
    t = typical.withColumnRenamed("city", "_tc")
    q = q.join(t, (q["city"] == t["_tc"]) & (q["intent"] == t["anchor"]), "left").drop("_tc", "anchor")
    q = q.join(F.broadcast(top_list), F.lit(True), "left")
    q = q.withColumn("top_cities", F.when(F.col("intent") == "trend", F.col("top_cities")))

    answer = (
        F.when(F.col("intent") == "summary", F.concat_ws(
            "", F.lit("In "), F.col("city"), F.lit(": median price ₹"), _money(F.col("median_price")),
            F.lit(", average ₹"), _money(F.col("avg_price")), F.lit(", range ₹"),
            _money(F.col("min_price")), F.lit(" to ₹"), _money(F.col("max_price")),
            F.lit(", median ₹"), _money(F.col("median_ppsf")), F.lit(" per sqft.")))
        .when(F.col("intent").isin("max", "min"), F.concat_ws(
            "", F.lit("The "), F.when(F.col("intent") == "max", F.lit("highest")).otherwise(F.lit("lowest")),
            F.lit(" price in "), F.col("city"), F.lit(" is ₹"), _money(F.col("anchor_price")),
            F.lit(". Listings within 10% of it have on average "), _one(F.col("avg_beds")),
            F.lit(" beds, "), _one(F.col("avg_baths")), F.lit(" baths and "),
            _money(F.col("avg_size_sqft")), F.lit(" sqft.")))
        .when(F.col("intent") == "trend", F.concat(
            F.lit("Cities with the highest median price per sqft: "),
            F.array_join(F.col("top_cities"), ", "), F.lit(".")))
        .when(F.col("intent") == "no_city", F.lit(
            "Please name a city so that I can look up its prices."))
        .otherwise(F.lit("I can answer questions about prices, costs and market trends by city.")))
    return q.select("question_id", "intent", "city", "median_price", "avg_price", "min_price", "max_price",
                    "median_ppsf", "anchor_price", "avg_beds", "avg_baths", "avg_size_sqft", "top_cities",
                    answer.alias("answer"))
