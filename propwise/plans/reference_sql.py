"""Reference SQL (DuckDB dialect) for queries whose result can be stated in SQL.

The statements read the landed tables registered as views under their table
names and are used by the test-suite to check the Spark jobs. They spell out
the same definitions independently: plain window functions and exact
``quantile_cont`` where the jobs add up counted values.
"""

# Outer white space in the Unicode sense, as an RE2 class.
_WS = r"[\t\n\x{0B}\f\r\x{85}\p{Z}]"


def _strip(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


def _norm(x: str) -> str:
    return f"lower({_strip(x)})"


def _title(x: str) -> str:
    return (f"array_to_string(list_transform(regexp_extract_all({x}, '(\\p{{L}}+|\\P{{L}}+)'), "
            f"lambda p: CASE WHEN regexp_matches(p, '^\\p{{L}}') THEN upper(p[1]) || lower(p[2:]) ELSE p END), '')")


def _size_num(x: str) -> str:
    return f"TRY_CAST(NULLIF(regexp_extract({x}, '([0-9]+(\\.[0-9]+)?)', 1), '') AS DOUBLE)"


def _size_mid(x: str) -> str:
    runs = f"regexp_extract_all({x}, '[0-9]+')"
    return (f"CASE WHEN len({runs}) > 0 THEN (CAST({runs}[1] AS DOUBLE) + CAST({runs}[-1] AS DOUBLE)) / 2 END")


def _absolute_date(x: str) -> str:
    return ("COALESCE("
            f"CASE WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN try_strptime({x}, '%Y-%m-%d') END, "
            f"CASE WHEN regexp_full_match({x}, '[A-Za-z]{{3}} [0-9]{{1,2}}, [0-9]{{4}}') THEN try_strptime({x}, '%b %d, %Y') END, "
            f"CASE WHEN regexp_full_match({x}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') THEN try_strptime({x}, '%m/%d/%Y') END, "
            f"CASE WHEN regexp_full_match({x}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') THEN try_strptime({x}, '%d/%m/%Y') END"
            ")::DATE")


def _listing_date(x: str) -> str:
    before = f"split_part({x}, 'mo', 1)"
    return (f"CASE WHEN contains({x}, 'mo ago') AND regexp_full_match({before}, '\\s*[0-9]+\\s*') "
            f"THEN (DATE '2024-07-01' - INTERVAL (CAST(trim({before}) AS INTEGER)) MONTH)::DATE "
            f"ELSE {_absolute_date(x)} END")


# Serving rows: listings with a price and a first-number size, title-cased
# names, filled defaults, listing date and the neighborhood percentile rank.
SERVING_ROWS = f"""
serving_base AS (
  SELECT listing_id,
    {_title(_strip('city'))} AS city,
    {_title(_strip('neighborhood'))} AS neighborhood,
    {_title("coalesce(type, 'Unknown')")} AS type,
    coalesce(beds, 2.0) AS beds, coalesce(baths, 2.0) AS baths,
    {_size_num('size')} AS size_sqft, price,
    CASE WHEN date IS NULL THEN DATE '2025-02-19' ELSE {_listing_date('date')} END AS date
  FROM listings_raw
),
serving AS (
  SELECT *, CASE WHEN city IS NULL OR neighborhood IS NULL OR price_per_sqft IS NULL THEN NULL ELSE
      (rank() OVER w + count(price_per_sqft) OVER (w RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
      / 2.0 / count(price_per_sqft) OVER (PARTITION BY city, neighborhood) END AS neighborhood_rank
  FROM (SELECT *, price / NULLIF(size_sqft, 0) AS price_per_sqft FROM serving_base
        WHERE price IS NOT NULL AND size_sqft IS NOT NULL)
  WINDOW w AS (PARTITION BY city, neighborhood ORDER BY price_per_sqft NULLS LAST)
)"""

NEIGHBORHOOD_STATS_CTE = """
stats AS (
  SELECT city, neighborhood, count(*) AS n_listings, quantile_cont(price_per_sqft, 0.5) AS median_ppsf
  FROM serving WHERE city IS NOT NULL AND neighborhood IS NOT NULL
  GROUP BY city, neighborhood HAVING count(*) > 5
)"""

NEIGHBORHOOD_STATS = f"WITH {SERVING_ROWS}, {NEIGHBORHOOD_STATS_CTE}\nSELECT * FROM stats"

NEIGHBORHOOD_ROI = f"""WITH {SERVING_ROWS}, {NEIGHBORHOOD_STATS_CTE}
SELECT city, neighborhood, n_listings, median_ppsf,
       median_ppsf * n_listings / (SELECT max(n_listings) FROM stats) AS roi_score
FROM stats"""

BEST_INVESTMENTS = f"""WITH {SERVING_ROWS}, {NEIGHBORHOOD_STATS_CTE},
roi AS (SELECT *, median_ppsf * n_listings / (SELECT max(n_listings) FROM stats) AS roi_score FROM stats)
SELECT CAST(row_number() OVER (ORDER BY roi_score DESC NULLS LAST, city, neighborhood) AS INTEGER) AS position,
       city, neighborhood, median_ppsf, roi_score
FROM roi ORDER BY roi_score DESC NULLS LAST, city, neighborhood LIMIT 10"""


def _neighborhoods_by_price(order: str) -> str:
    return f"""WITH {SERVING_ROWS}, {NEIGHBORHOOD_STATS_CTE}
SELECT city, position, neighborhood, median_ppsf, n_listings FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY city ORDER BY median_ppsf {order} NULLS LAST, neighborhood)
         AS INTEGER) AS position FROM stats)
WHERE position <= 10"""


MOST_EXPENSIVE_NEIGHBORHOODS = _neighborhoods_by_price("DESC")
MOST_AFFORDABLE_NEIGHBORHOODS = _neighborhoods_by_price("ASC")

CITY_PRICE_SUMMARY = f"""WITH {SERVING_ROWS}
SELECT city, count(*) AS n_listings, quantile_cont(price, 0.5) AS median_price, avg(price) AS avg_price,
       min(price) AS min_price, max(price) AS max_price, quantile_cont(price_per_sqft, 0.5) AS median_ppsf
FROM serving WHERE city IS NOT NULL GROUP BY city"""

TOP_CITIES = f"""WITH {SERVING_ROWS},
c AS (SELECT city, quantile_cont(price_per_sqft, 0.5) AS median_ppsf FROM serving
      WHERE city IS NOT NULL GROUP BY city)
SELECT CAST(row_number() OVER (ORDER BY median_ppsf DESC NULLS LAST, city) AS INTEGER) AS position,
       city, median_ppsf
FROM c ORDER BY median_ppsf DESC NULLS LAST, city LIMIT 3"""

TYPICAL_FEATURES = f"""WITH {SERVING_ROWS},
a AS (SELECT city, 'max' AS anchor, max(price) AS anchor_price FROM serving WHERE city IS NOT NULL GROUP BY city
      UNION ALL
      SELECT city, 'min', min(price) FROM serving WHERE city IS NOT NULL GROUP BY city)
SELECT a.city, a.anchor, a.anchor_price, count(*) AS n_similar, avg(s.beds) AS avg_beds,
       avg(s.baths) AS avg_baths, avg(s.size_sqft) AS avg_size_sqft
FROM a JOIN serving s ON s.city = a.city AND abs(s.price - a.anchor_price) <= 0.1 * a.anchor_price
GROUP BY a.city, a.anchor, a.anchor_price"""

SUPPORTED_NEIGHBORHOODS = f"""WITH {SERVING_ROWS}, {NEIGHBORHOOD_STATS_CTE}
SELECT s.listing_id, s.city, s.neighborhood, t.n_listings
FROM serving s JOIN stats t ON s.city = t.city AND s.neighborhood = t.neighborhood"""

YEARLY_PRICE_TREND = f"""WITH {SERVING_ROWS}, {NEIGHBORHOOD_STATS_CTE}
SELECT s.city, s.neighborhood, CAST(year(s.date) AS INTEGER) AS year, quantile_cont(s.price_per_sqft, 0.5) AS median_ppsf
FROM serving s JOIN stats t ON s.city = t.city AND s.neighborhood = t.neighborhood
WHERE s.date IS NOT NULL GROUP BY 1, 2, 3"""

PREPARE_LISTINGS = f"""WITH {SERVING_ROWS}
SELECT listing_id, city, neighborhood, type, beds, baths, size_sqft, price, price_per_sqft, date,
       neighborhood_rank FROM serving"""

LISTINGS_IN_LOCATION = f"""WITH {SERVING_ROWS}
SELECT listing_id, city, neighborhood, price, price_per_sqft FROM serving
WHERE {_norm('city')} = 'varunapur' AND {_norm('neighborhood')} = 'lotus layout'"""

PARSE_LISTING_FIELDS = f"""SELECT listing_id, {_norm('city')} AS city_key, {_norm('neighborhood')} AS neighborhood_key,
  {_title(_strip('city'))} AS city_title, {_title(_strip('neighborhood'))} AS neighborhood_title,
  {_size_mid('size')} AS size_mid, {_size_num('size')} AS size_num,
  price / NULLIF({_size_num('size')}, 0) AS price_per_sqft,
  {_size_mid('size')} / NULLIF(beds, 0) AS sqft_per_bed,
  {_listing_date('date')} AS listing_date
FROM listings_raw"""

DUPLICATE_COUNT = """SELECT CAST(sum(k) AS BIGINT) AS n_rows, CAST(sum(k - 1) AS BIGINT) AS n_duplicates FROM (
  SELECT count(*) AS k FROM listings_raw
  GROUP BY property_id, url, city, neighborhood, type, beds, baths, size, price, date, scraped_at)"""

FIRST_LISTINGS = "SELECT * FROM listings_raw ORDER BY listing_id LIMIT 1000"

SAMPLE_LISTINGS = """SELECT *, CAST(('0x' || substr(md5(CAST(listing_id AS VARCHAR) || ':42'), 1, 8))::UBIGINT AS BIGINT)
  AS sample_hash FROM listings_raw ORDER BY sample_hash, listing_id LIMIT 10"""

CURRENT_LISTINGS = """SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY property_id ORDER BY scraped_at DESC, listing_id DESC) AS rn
  FROM listings_raw WHERE property_id IS NOT NULL) WHERE rn = 1"""

QUARANTINE_INCOMPLETE_LISTINGS = f"""
SELECT listing_id, 'missing_price' AS reason FROM listings_raw WHERE price IS NULL
UNION ALL
SELECT listing_id, 'missing_size' FROM listings_raw WHERE {_size_num('size')} IS NULL"""

CLASSIFY_QUESTIONS = """SELECT question_id,
  CASE WHEN (contains(lower(text), 'price') OR contains(lower(text), 'cost') OR contains(text, '₹')) THEN
         CASE WHEN contains(lower(text), 'max') OR contains(lower(text), 'highest') THEN 'max'
              WHEN contains(lower(text), 'min') OR contains(lower(text), 'lowest') THEN 'min'
              ELSE 'summary' END
       WHEN contains(lower(text), 'trend') THEN 'trend'
       ELSE 'other' END AS intent
FROM questions"""

CRIME_SCORES = f"""WITH a AS (
  SELECT {_norm('city')} AS city, {_norm('neighborhood')} AS neighborhood, article_id,
         CASE WHEN regexp_full_match(substr(published_at, 1, 10), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
              THEN try_strptime(substr(published_at, 1, 10), '%Y-%m-%d')::DATE END AS d
  FROM news_articles),
r AS (SELECT * FROM a WHERE d > DATE '2024-07-01' - INTERVAL 90 DAY AND d <= DATE '2024-07-01'),
places AS (SELECT DISTINCT city, neighborhood FROM a WHERE city IS NOT NULL)
SELECT p.city, p.neighborhood, CAST(n AS BIGINT) AS n_recent,
       CAST(least(50, greatest(10, 5 * n)) AS INTEGER) AS crime_score
FROM (SELECT p.*, CASE WHEN p.neighborhood IS NULL
        THEN (SELECT count(DISTINCT article_id) FROM r WHERE r.city = p.city)
        ELSE (SELECT count(DISTINCT article_id) FROM r WHERE r.city = p.city AND r.neighborhood = p.neighborhood)
      END AS n FROM places p) p"""

GEOCODE_LOCATIONS = f"""WITH l AS (
  SELECT DISTINCT {_norm('city')} AS city, {_norm('neighborhood')} AS neighborhood FROM listings_raw),
g AS (SELECT {_norm('city')} AS city, {_norm('neighborhood')} AS neighborhood, place_id, latitude, longitude,
        row_number() OVER (PARTITION BY {_norm('city')}, {_norm('neighborhood')} ORDER BY match_rank, place_id) AS rn
      FROM gazetteer)
SELECT l.city, l.neighborhood, g.place_id, g.latitude, g.longitude
FROM l LEFT JOIN g ON l.city = g.city AND l.neighborhood = g.neighborhood AND g.rn = 1
WHERE l.city IS NOT NULL AND l.neighborhood IS NOT NULL"""

METRIC_PAIR_SUMMARY = f"""WITH {SERVING_ROWS},
m AS (SELECT city, neighborhood, 'price_per_sqft' AS mx, 'beds' AS my, price_per_sqft AS x, beds AS y FROM serving
  UNION ALL SELECT city, neighborhood, 'price_per_sqft', 'baths', price_per_sqft, baths FROM serving
  UNION ALL SELECT city, neighborhood, 'price_per_sqft', 'size_sqft', price_per_sqft, size_sqft FROM serving
  UNION ALL SELECT city, neighborhood, 'beds', 'baths', beds, baths FROM serving
  UNION ALL SELECT city, neighborhood, 'beds', 'size_sqft', beds, size_sqft FROM serving
  UNION ALL SELECT city, neighborhood, 'baths', 'size_sqft', baths, size_sqft FROM serving),
b AS (SELECT city, neighborhood, mx, my, CASE WHEN x IS NOT NULL AND y IS NOT NULL THEN x END AS x,
             CASE WHEN x IS NOT NULL AND y IS NOT NULL THEN y END AS y FROM m
      WHERE city IS NOT NULL AND neighborhood IS NOT NULL)
SELECT city, neighborhood, mx AS metric_x, my AS metric_y, count(x) AS n, avg(x) AS mean_x, avg(y) AS mean_y,
  CASE WHEN count(x) >= 2 AND stddev_samp(x) > 0 AND stddev_samp(y) > 0
       THEN covar_samp(x, y) / (stddev_samp(x) * stddev_samp(y)) END AS correlation
FROM b GROUP BY 1, 2, 3, 4"""

# Three passes, each with quartiles of the rows that the one before kept.
IQR_OUTLIER_FILTER = f"""
WITH sized AS (
  SELECT listing_id, price, size, price / NULLIF(size, 0) AS price_per_sqft
  FROM (SELECT listing_id, price, {_size_num('size')} AS size FROM listings_raw)),
q1 AS (SELECT quantile_cont(price, 0.25) AS a, quantile_cont(price, 0.75) AS b FROM sized),
p1 AS (SELECT sized.* FROM sized, q1 WHERE price BETWEEN a - 1.5 * (b - a) AND b + 1.5 * (b - a)),
q2 AS (SELECT quantile_cont(size, 0.25) AS a, quantile_cont(size, 0.75) AS b FROM p1),
p2 AS (SELECT p1.* FROM p1, q2 WHERE size BETWEEN a - 1.5 * (b - a) AND b + 1.5 * (b - a)),
q3 AS (SELECT quantile_cont(price_per_sqft, 0.25) AS a, quantile_cont(price_per_sqft, 0.75) AS b FROM p2)
SELECT p2.* FROM p2, q3 WHERE price_per_sqft BETWEEN a - 1.5 * (b - a) AND b + 1.5 * (b - a)"""

COMPARABLE_LISTINGS = f"""
WITH {SERVING_ROWS},
newest AS (
  SELECT listing_id, property_id FROM listings_raw WHERE property_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY property_id ORDER BY scraped_at DESC, listing_id DESC) = 1)
SELECT r.request_id, row_number() OVER w AS position, s.listing_id, n.property_id, s.beds, s.baths, s.size_sqft, s.price, s.price_per_sqft
FROM valuation_requests r
JOIN serving s ON {_norm('s.city')} = {_norm('r.city')} AND {_norm('s.neighborhood')} = {_norm('r.neighborhood')} AND lower(s.type) = lower(r.type)
JOIN newest n ON n.listing_id = s.listing_id
WINDOW w AS (PARTITION BY r.request_id ORDER BY abs(s.size_sqft - r.size_sqft), s.listing_id)
QUALIFY row_number() OVER w <= 10"""

# A price that differs from the one before starts a version; so does a property's first scrape.
PROPERTY_PRICE_HISTORY = """
WITH scrapes AS (
  SELECT property_id, scraped_at, price FROM listings_raw WHERE property_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY property_id, scraped_at ORDER BY listing_id DESC) = 1),
marked AS (
  SELECT *, row_number() OVER w = 1 OR price IS DISTINCT FROM lag(price) OVER w AS starts
  FROM scrapes WINDOW w AS (PARTITION BY property_id ORDER BY scraped_at)),
numbered AS (SELECT *, sum(starts::INT) OVER (PARTITION BY property_id ORDER BY scraped_at) AS version FROM marked),
versions AS (
  SELECT property_id, version, any_value(price) AS price, min(scraped_at) AS valid_from, count(*) AS n_scrapes
  FROM numbered GROUP BY property_id, version)
SELECT *, lead(valid_from) OVER w AS valid_to, price / NULLIF(lag(price) OVER w, 0) AS price_ratio
FROM versions WINDOW w AS (PARTITION BY property_id ORDER BY version)"""

STALE_LISTINGS = f"""
WITH newest AS (
  SELECT *, {_norm('city')} AS place FROM listings_raw WHERE property_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY property_id ORDER BY scraped_at DESC, listing_id DESC) = 1)
SELECT place AS city, row_number() OVER (PARTITION BY place ORDER BY scraped_at, property_id) AS position, property_id, listing_id, url, scraped_at,
  floor(epoch(TIMESTAMP '2024-07-01' - scraped_at) / 86400)::INT AS age_days
FROM newest WHERE scraped_at < TIMESTAMP '2024-07-01' - INTERVAL 90 DAY"""

NEIGHBORHOOD_PRICE_MOMENTUM = f"""
WITH trend AS ({YEARLY_PRICE_TREND})
SELECT t.year, row_number() OVER (PARTITION BY t.year ORDER BY t.median_ppsf / NULLIF(b.median_ppsf, 0) DESC NULLS LAST, t.city, t.neighborhood) AS position,
  t.city, t.neighborhood, t.median_ppsf, b.median_ppsf AS previous_ppsf, t.median_ppsf / NULLIF(b.median_ppsf, 0) AS change_ratio
FROM trend t JOIN trend b ON b.city = t.city AND b.neighborhood = t.neighborhood AND b.year = t.year - 1"""

MARKET_BALANCE = f"""
WITH spans AS (
  SELECT property_id, date_trunc('month', min(scraped_at)) AS first_month, date_trunc('month', max(scraped_at)) AS last_month,
         {_norm("arg_max(struct_pack(x := city), (scraped_at, listing_id)).x")} AS city,
         {_norm("arg_max(struct_pack(x := neighborhood), (scraped_at, listing_id)).x")} AS neighborhood
  FROM listings_raw WHERE property_id IS NOT NULL GROUP BY property_id),
events AS (
  SELECT city, neighborhood, m AS month, 1 AS listed, CAST(m = first_month AS INTEGER) AS new, 0 AS asked
  FROM (SELECT *, unnest(generate_series(first_month, last_month, INTERVAL 1 MONTH)) AS m FROM spans)
  UNION ALL
  SELECT {_norm('city')}, {_norm('neighborhood')}, date_trunc('month', requested_at), 0, 0, 1 FROM valuation_requests)
SELECT city, neighborhood, CAST(month AS DATE) AS month, CAST(sum(listed) AS BIGINT) AS n_listed, CAST(sum(new) AS BIGINT) AS n_new,
       CAST(sum(asked) AS BIGINT) AS n_requests, sum(asked) / NULLIF(sum(listed), 0) AS requests_per_listing
FROM events WHERE city IS NOT NULL AND neighborhood IS NOT NULL GROUP BY ALL"""

PRICE_PROJECTIONS = f"""
WITH {SERVING_ROWS},
kept AS (SELECT * FROM serving WHERE city IS NOT NULL AND neighborhood IS NOT NULL AND listing_id IN (SELECT listing_id FROM ({IQR_OUTLIER_FILTER}))),
months AS (
  SELECT city, neighborhood, date_diff('month', DATE '2024-07-01', date_trunc('month', date)) AS x, ln(quantile_cont(price_per_sqft, 0.5)) AS y
  FROM kept WHERE date < DATE '2024-07-01' GROUP BY ALL HAVING quantile_cont(price_per_sqft, 0.5) > 0),
trends AS (
  SELECT city, neighborhood, count(*) AS n, regr_intercept(y, x) AS now, regr_slope(y, x) AS slope FROM months GROUP BY ALL)
SELECT city, neighborhood, coalesce(n, 0) AS n_months, CASE WHEN n >= 12 THEN exp(now) END AS current_ppsf,
       CASE WHEN n >= 12 THEN exp(now + 12 * slope) END AS projected_ppsf, CASE WHEN n >= 12 THEN exp(12 * slope) END AS growth_ratio
FROM (SELECT city, neighborhood FROM kept GROUP BY ALL HAVING count(*) > 5) LEFT JOIN trends USING (city, neighborhood)"""

ALL = {
    "best_investments": BEST_INVESTMENTS,
    "neighborhood_stats": NEIGHBORHOOD_STATS,
    "neighborhood_roi": NEIGHBORHOOD_ROI,
    "most_expensive_neighborhoods": MOST_EXPENSIVE_NEIGHBORHOODS,
    "most_affordable_neighborhoods": MOST_AFFORDABLE_NEIGHBORHOODS,
    "city_price_summary": CITY_PRICE_SUMMARY,
    "top_cities": TOP_CITIES,
    "typical_features": TYPICAL_FEATURES,
    "supported_neighborhoods": SUPPORTED_NEIGHBORHOODS,
    "yearly_price_trend": YEARLY_PRICE_TREND,
    "prepare_listings": PREPARE_LISTINGS,
    "listings_in_location": LISTINGS_IN_LOCATION,
    "parse_listing_fields": PARSE_LISTING_FIELDS,
    "duplicate_count": DUPLICATE_COUNT,
    "first_listings": FIRST_LISTINGS,
    "sample_listings": SAMPLE_LISTINGS,
    "current_listings": CURRENT_LISTINGS,
    "quarantine_incomplete_listings": QUARANTINE_INCOMPLETE_LISTINGS,
    "classify_questions": CLASSIFY_QUESTIONS,
    "crime_scores": CRIME_SCORES,
    "geocode_locations": GEOCODE_LOCATIONS,
    "metric_pair_summary": METRIC_PAIR_SUMMARY,
    "iqr_outlier_filter": IQR_OUTLIER_FILTER,
    "comparable_listings": COMPARABLE_LISTINGS,
    "property_price_history": PROPERTY_PRICE_HISTORY,
    "stale_listings": STALE_LISTINGS,
    "neighborhood_price_momentum": NEIGHBORHOOD_PRICE_MOMENTUM,
    "market_balance": MARKET_BALANCE,
    "price_projections": PRICE_PROJECTIONS,
}
