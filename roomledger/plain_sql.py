"""Plain-SQL statements of what the jobs return, for checking them in DuckDB.

Each constant is one DuckDB query over the feed tables registered as views
under their names (``listing_rows``, ``partner_rows``, ``feed_files``, ``column_rules``). They
restate the conversion rules independently of the Spark expressions and serve
as test oracles; the jobs themselves never run them.
"""

from __future__ import annotations

# ---- conversion rules, restated as DuckDB expressions ------------------------------------

_CTL = r"'^[\x00-\x20]+|[\x00-\x20]+$'"


def _trim(c: str) -> str:
    return f"regexp_replace({c}, {_CTL}, '', 'g')"


def _digits(c: str) -> str:
    return f"translate({_trim(c)}, ' $,{{%', '')"


def _int(c: str) -> str:
    d = _digits(c)
    return (
        f"(CASE WHEN {c} IS NULL OR {_trim(c)} = '' THEN 0 "
        f"WHEN regexp_matches({d}, '^[+-]?[0-9]+$') THEN CAST({d} AS INTEGER) "
        f"ELSE error('unreadable int ' || {c}) END)"
    )


_DOUBLE_RE = r"'^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$'"


def _dec(c: str) -> str:
    d = _digits(c)
    return (
        f"(CASE WHEN {c} IS NULL OR {_trim(c)} = '' THEN 0.0 "
        f"WHEN regexp_matches({d}, {_DOUBLE_RE}) THEN CAST({d} AS DOUBLE) "
        f"ELSE error('unreadable decimal ' || {c}) END)"
    )


def _coord(c: str) -> str:
    t = _trim(c)
    return f"(CASE WHEN regexp_matches({t}, {_DOUBLE_RE}) THEN CAST({t} AS DOUBLE) END)"


def _date(c: str) -> str:
    found = f"regexp_extract({c}, '^[ \\t]*([0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}})([^0-9]|$)', 1)"
    return f"CAST(try_strptime(nullif({found}, ''), '%m/%d/%Y') AS DATE)"


def _flag(c: str) -> str:
    return f"coalesce(lower({_trim(c)}) = 't', false)"


def _brace(c: str) -> str:
    out = f"translate({c}, '{{}}\"', '')"
    out = f"replace({out}, 'translation missing: en.hosting_amenity_49', '')"
    out = f"replace({out}, 'translation missing: en.hosting_amenity_50', '')"
    return f"(CASE WHEN {c} IS NULL OR {c} = '' THEN NULL ELSE {out} END)"


def _bracket(c: str) -> str:
    return f"(CASE WHEN {c} IS NULL OR {c} = '' THEN NULL ELSE translate({c}, '[]''', '') END)"


def _market(c: str = "market") -> str:
    return f"trim({c})"


# Columns the oracles use, with their rule and typed name.
_TYPED = [
    ("id", _int, "id_formatted"),
    ("host_id", _int, "host_id_formatted"),
    ("scrape_id", None, "scrape_id"),
    ("market", None, "market"),
    ("description", None, "description"),
    ("name", None, "name"),
    ("room_type", None, "room_type"),
    ("neighbourhood_cleansed", None, "neighbourhood_cleansed"),
    ("host_is_superhost", None, "host_is_superhost"),
    ("license", None, "license"),
    ("bedrooms", _int, "bedrooms_formatted"),
    ("accommodates", _int, "accommodates_formatted"),
    ("availability_30", _int, "availability_30_formatted"),
    ("availability_60", _int, "availability_60_formatted"),
    ("availability_90", _int, "availability_90_formatted"),
    ("availability_365", _int, "availability_365_formatted"),
    ("number_of_reviews", _int, "number_of_reviews_formatted"),
    ("review_scores_rating", _int, "review_scores_rating_formatted"),
    ("review_scores_cleanliness", _int, "review_scores_cleanliness_formatted"),
    ("review_scores_location", _int, "review_scores_location_formatted"),
    ("calculated_host_listings_count", _int, "calculated_host_listings_count_formatted"),
    ("host_response_rate", _int, "host_response_rate_formatted"),
    ("host_response_time", None, "host_response_time"),
    ("minimum_nights", _int, "minimum_nights_formatted"),
    ("price", _dec, "price_formatted"),
    ("latitude", _coord, "latitude_formatted"),
    ("longitude", _coord, "longitude_formatted"),
    ("last_scraped", _date, "last_scraped_date"),
    ("first_review", _date, "first_review_date"),
    ("last_review", _date, "last_review_date"),
    ("instant_bookable", _flag, "instant_bookable_b"),
    ("requires_license", _flag, "requires_license_b"),
    ("amenities", _brace, "amenities_formatted"),
    ("jurisdiction_names", _brace, "jurisdiction_names_formatted"),
    ("host_verifications", _bracket, "host_verifications_formatted"),
]

_TYPED_SELECT = ", ".join(f"{fn(src) if fn else src} AS {dst}" for src, fn, dst in _TYPED)

# Typed rows, the current row per listing and the chosen row per listing and scrape.
_PRELUDE = f"""
WITH typed AS (SELECT {_TYPED_SELECT} FROM listing_rows),
latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id_formatted
      ORDER BY scrape_id DESC, price_formatted DESC, availability_30_formatted DESC) AS rn
    FROM typed) WHERE rn = 1),
per_scrape AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id_formatted, scrape_id
      ORDER BY price_formatted DESC, availability_30_formatted DESC) AS rn
    FROM typed) WHERE rn = 1)
"""

_LISTING_COLUMNS = (
    "id_formatted, scrape_id, market, description, bedrooms_formatted, availability_30_formatted, "
    "price_formatted, latitude_formatted, last_scraped_date, instant_bookable_b, amenities_formatted, "
    "host_verifications_formatted"
)

# ---- the statements ----------------------------------------------------------------------------

TYPED_LISTING_COLUMNS = _PRELUDE + f"SELECT {_LISTING_COLUMNS} FROM typed"

LATEST_LISTING_STATE = _PRELUDE + f"SELECT {_LISTING_COLUMNS} FROM latest"

NORMALIZE_DECIMAL = "SELECT id, " + ", ".join(
    f"{_dec(c)} AS {c}_formatted"
    for c in [
        "bathrooms", "price", "weekly_price", "monthly_price", "security_deposit",
        "cleaning_fee", "extra_people", "reviews_per_month",
    ]
) + " FROM listing_rows"

NORMALIZE_INT = "SELECT id, " + ", ".join(
    f"{_int(c)} AS {c}_formatted"
    for c in [
        "id", "host_id", "host_response_rate", "host_acceptance_rate", "host_listings_count",
        "host_total_listings_count", "accommodates", "bedrooms", "beds", "square_feet",
        "guests_included", "minimum_nights", "maximum_nights", "availability_30", "availability_60",
        "availability_90", "availability_365", "number_of_reviews", "review_scores_rating",
        "review_scores_accuracy", "review_scores_cleanliness", "review_scores_checkin",
        "review_scores_communication", "review_scores_location", "review_scores_value",
        "calculated_host_listings_count",
    ]
) + " FROM listing_rows"

NORMALIZE_COORD = (
    f"SELECT id, {_coord('latitude')} AS latitude_formatted, {_coord('longitude')} AS longitude_formatted "
    "FROM listing_rows"
)

NORMALIZE_DATE = "SELECT id, " + ", ".join(
    f"{_date(c)} AS {c}_date"
    for c in ["last_scraped", "host_since", "calendar_last_scraped", "first_review", "last_review"]
) + " FROM listing_rows"

NORMALIZE_BRACE_LIST = (
    f"SELECT id, {_brace('amenities')} AS amenities_formatted, "
    f"{_brace('jurisdiction_names')} AS jurisdiction_names_formatted FROM listing_rows"
)

NORMALIZE_BRACKET_LIST = f"SELECT id, {_bracket('host_verifications')} AS host_verifications_formatted FROM listing_rows"

NORMALIZE_FLAG = "SELECT id, " + ", ".join(
    f"{_flag(c)} AS {c}_b"
    for c in [
        "host_has_profile_pic", "host_identity_verified", "is_location_exact", "has_availability",
        "requires_license", "instant_bookable", "is_business_travel_ready",
        "require_guest_profile_picture", "require_guest_phone_verification",
    ]
) + " FROM listing_rows"

FILL_NULL_DEFAULTS = """
SELECT id, scrape_id, coalesce(bedrooms, '0') AS bedrooms, coalesce(host_response_rate, '0') AS host_response_rate,
  coalesce(availability_30, '0') AS availability_30, coalesce(price, '0.0') AS price,
  coalesce(cleaning_fee, '0.0') AS cleaning_fee, coalesce(amenities, '') AS amenities,
  coalesce(host_verifications, '') AS host_verifications, latitude, description
FROM listing_rows
"""

DERIVE_TYPED_COLUMNS = f"""
SELECT id, {_int('id')} AS id_formatted, price, {_dec('price')} AS price_formatted,
  latitude, {_coord('latitude')} AS latitude_formatted, last_scraped, {_date('last_scraped')} AS last_scraped_date,
  instant_bookable, {_flag('instant_bookable')} AS instant_bookable_b,
  amenities, {_brace('amenities')} AS amenities_formatted, description
FROM listing_rows
"""

PROJECT_RENAMED = _PRELUDE + "SELECT id_formatted AS host_id, name AS host_name, amenities_formatted AS amenities FROM typed"

EXPLODE_LIST = _PRELUDE + """
SELECT id_formatted, scrape_id, unnest(string_split(jurisdiction_names_formatted, ',')) AS token
FROM typed WHERE jurisdiction_names_formatted IS NOT NULL
"""

AMENITY_MAPPING = _PRELUDE + """
SELECT id_formatted AS host_id, name AS host_name, unnest(string_split(amenities_formatted, ',')) AS individual_amenities
FROM typed WHERE amenities_formatted IS NOT NULL
"""

LOAD_AUDIT = _PRELUDE + """
SELECT 96 AS raw_columns, 96 AS typed_columns, true AS columns_match,
  (SELECT count(*) FROM listing_rows) AS raw_rows, (SELECT count(*) FROM typed) AS typed_rows,
  (SELECT count(*) FROM (SELECT unnest(string_split(amenities_formatted, ',')) FROM typed
     WHERE amenities_formatted IS NOT NULL)) AS mapping_rows
"""

PREVIEW_ROWS = f"""
SELECT id, scrape_id, price FROM listing_rows
ORDER BY TRY_CAST({_trim('id')} AS BIGINT) NULLS FIRST, scrape_id NULLS FIRST, price NULLS FIRST
LIMIT 100
"""

AVAILABILITY_BY_ROOM_TYPE = _PRELUDE + f"""
SELECT {_market()} AS market, room_type, count(*) AS listings,
  avg(availability_30_formatted) AS avg_availability_30, avg(availability_90_formatted) AS avg_availability_90,
  avg(availability_365_formatted) AS avg_availability_365
FROM latest GROUP BY 1, 2
"""

REVIEW_SCORES_BY_MARKET = _PRELUDE + f"""
SELECT {_market()} AS market, count(*) AS reviewed, sum(number_of_reviews_formatted)::BIGINT AS reviews,
  avg(CASE WHEN review_scores_rating_formatted > 0 THEN review_scores_rating_formatted END) AS avg_rating,
  avg(CASE WHEN review_scores_cleanliness_formatted > 0 THEN review_scores_cleanliness_formatted END) AS avg_cleanliness,
  avg(CASE WHEN review_scores_location_formatted > 0 THEN review_scores_location_formatted END) AS avg_location
FROM latest WHERE number_of_reviews_formatted > 0 GROUP BY 1
"""

MONTHLY_MARKET_SUPPLY = _PRELUDE + f"""
SELECT {_market()} AS market, substr(scrape_id, 1, 4) || '-' || substr(scrape_id, 5, 2) AS month,
  count(DISTINCT id_formatted) AS listings, count(DISTINCT host_id_formatted) AS hosts,
  avg(CASE WHEN price_formatted > 0 THEN price_formatted END) AS avg_price
FROM per_scrape GROUP BY 1, 2
"""

PRICE_CHANGE_HISTORY = _PRELUDE + """
, marked AS (
  SELECT id_formatted, scrape_id, price_formatted,
    CASE WHEN lag(price_formatted) OVER w IS NOT DISTINCT FROM price_formatted THEN 0 ELSE 1 END AS new_run
  FROM per_scrape WINDOW w AS (PARTITION BY id_formatted ORDER BY scrape_id)),
runs AS (
  SELECT id_formatted, scrape_id, price_formatted,
    sum(new_run) OVER (PARTITION BY id_formatted ORDER BY scrape_id ROWS UNBOUNDED PRECEDING) AS run
  FROM marked),
periods AS (
  SELECT id_formatted, any_value(price_formatted) AS price, min(scrape_id) AS valid_from, count(*) AS scrapes
  FROM runs GROUP BY id_formatted, run)
SELECT id_formatted, price, valid_from,
  lead(valid_from) OVER (PARTITION BY id_formatted ORDER BY valid_from) AS valid_to, scrapes
FROM periods
"""

LISTING_SCRAPE_DIFF = _PRELUDE + f"""
, rows_m AS (SELECT {_market()} AS market, scrape_id, id_formatted, price_formatted FROM per_scrape),
scrapes AS (SELECT DISTINCT market, scrape_id FROM rows_m),
pairs AS (
  SELECT * FROM (SELECT market, scrape_id,
    lag(scrape_id) OVER (PARTITION BY market ORDER BY scrape_id) AS previous FROM scrapes)
  WHERE previous IS NOT NULL)
SELECT p.market, p.scrape_id, p.previous,
  (SELECT count(*) FROM rows_m c WHERE c.market IS NOT DISTINCT FROM p.market AND c.scrape_id = p.scrape_id
     AND NOT EXISTS (SELECT 1 FROM rows_m o WHERE o.market IS NOT DISTINCT FROM p.market
       AND o.scrape_id = p.previous AND o.id_formatted = c.id_formatted)) AS added,
  (SELECT count(*) FROM rows_m o WHERE o.market IS NOT DISTINCT FROM p.market AND o.scrape_id = p.previous
     AND NOT EXISTS (SELECT 1 FROM rows_m c WHERE c.market IS NOT DISTINCT FROM p.market
       AND c.scrape_id = p.scrape_id AND c.id_formatted = o.id_formatted)) AS removed,
  (SELECT count(*) FROM rows_m c JOIN rows_m o ON c.id_formatted = o.id_formatted
     WHERE c.market IS NOT DISTINCT FROM p.market AND c.scrape_id = p.scrape_id
       AND o.market IS NOT DISTINCT FROM p.market AND o.scrape_id = p.previous
       AND c.price_formatted <> o.price_formatted) AS repriced
FROM pairs p
"""

MARKET_PRICE_INDEX = _PRELUDE + f"""
, rows_m AS (SELECT {_market()} AS market, scrape_id, id_formatted, price_formatted AS price FROM per_scrape),
scrapes AS (
  SELECT market, scrape_id, lag(scrape_id) OVER (PARTITION BY market ORDER BY scrape_id) AS previous
  FROM (SELECT DISTINCT market, scrape_id FROM rows_m)),
changes AS (
  SELECT s.market, s.scrape_id, count(o.price) AS matched, exp(avg(ln(c.price / o.price))) AS change
  FROM scrapes s
  JOIN rows_m c ON c.market IS NOT DISTINCT FROM s.market AND c.scrape_id = s.scrape_id
  LEFT JOIN rows_m o ON o.market IS NOT DISTINCT FROM s.market AND o.scrape_id = s.previous
    AND o.id_formatted = c.id_formatted AND o.price > 0 AND c.price > 0
  GROUP BY s.market, s.scrape_id)
SELECT market, scrape_id, matched, change,
  100 * product(coalesce(change, 1)) OVER (PARTITION BY market ORDER BY scrape_id) AS price_index
FROM changes
"""

LISTING_LIFETIME = _PRELUDE + """
SELECT id_formatted, min(scrape_id) AS first_scrape, max(scrape_id) AS last_scrape,
  count(DISTINCT scrape_id) AS scrapes, count(*) AS rows
FROM typed GROUP BY 1
"""

COLUMN_NULL_PROFILE = f"""
WITH pairs AS (SELECT * FROM listing_rows UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*))))
SELECT p.column_name, r.position::INTEGER AS position, count(*) AS rows, count(*) FILTER (WHERE value IS NULL) AS nulls,
  count(*) FILTER (WHERE {_trim('value')} = '') AS blanks, count(DISTINCT value) AS distinct_values,
  max(length(value))::INTEGER AS max_length
FROM pairs p LEFT JOIN column_rules r ON r.raw_name = p.column_name
GROUP BY p.column_name, r.position
"""

DATE_PARSE_FAILURES = f"""
WITH pairs AS (
  UNPIVOT (SELECT last_scraped, host_since, calendar_last_scraped, first_review, last_review FROM listing_rows)
  ON COLUMNS(*) INTO NAME column_name VALUE raw_value)
SELECT column_name, raw_value, count(*) AS rows FROM pairs
WHERE raw_value IS NOT NULL AND {_trim('raw_value')} <> '' AND {_date('raw_value')} IS NULL
GROUP BY 1, 2
"""

COORDINATE_RANGE_CHECK = f"""
SELECT * FROM (
  SELECT {_int('id')} AS id_formatted, scrape_id, latitude, longitude,
    CASE WHEN {_coord('latitude')} IS NULL OR {_coord('longitude')} IS NULL THEN 'missing'
         WHEN abs({_coord('latitude')}) > 90 OR abs({_coord('longitude')}) > 180 THEN 'out_of_range' END AS reason
  FROM listing_rows)
WHERE reason IS NOT NULL
"""

REVIEW_ACTIVITY_BY_MONTH = _PRELUDE + f"""
SELECT {_market()} AS market, strftime(first_review_date, '%Y-%m') AS month, count(*) AS listings
FROM latest WHERE first_review_date IS NOT NULL GROUP BY 1, 2
"""

_TOKENS = "list_filter(list_transform(string_split(amenities_formatted, ','), lambda x: trim(x)), lambda x: x <> '')"

HOST_VERIFICATION_MAPPING = _PRELUDE + """
SELECT DISTINCT id_formatted, verification FROM (
  SELECT id_formatted, unnest(list_filter(list_transform(string_split(host_verifications_formatted, ','),
    lambda x: trim(x)), lambda x: x <> '')) AS verification
  FROM latest WHERE host_verifications_formatted IS NOT NULL)
"""

AMENITY_COUNT_PER_LISTING = _PRELUDE + f"""
SELECT id_formatted, name, coalesce(len({_TOKENS}), 0)::BIGINT AS amenity_count FROM latest
"""

AMENITY_FREQUENCY = _PRELUDE + f"""
, listed AS (SELECT id_formatted, list_distinct({_TOKENS}) AS toks FROM latest WHERE amenities_formatted IS NOT NULL),
n AS (SELECT count(*) AS n FROM listed)
SELECT token, count(*) AS listings, count(*) / any_value(n.n) AS share
FROM (SELECT id_formatted, unnest(toks) AS token FROM listed) CROSS JOIN n GROUP BY token
"""

AMENITY_TOP_BY_MARKET = _PRELUDE + f"""
, offered AS (SELECT {_market()} AS market, unnest(list_distinct({_TOKENS})) AS token FROM latest),
counts AS (SELECT market, token, count(*) AS listings FROM offered GROUP BY 1, 2)
SELECT market, rank::INTEGER AS rank, token, listings FROM (
  SELECT *, row_number() OVER (PARTITION BY market ORDER BY listings DESC, token ASC) AS rank FROM counts)
WHERE rank <= 10
"""

HOST_PORTFOLIO = _PRELUDE + f"""
SELECT host_id_formatted, count(*) AS listings, count(DISTINCT {_market()}) AS markets,
  sum(accommodates_formatted)::BIGINT AS capacity,
  avg(CASE WHEN price_formatted > 0 THEN price_formatted END) AS avg_price,
  count(*) FILTER (WHERE price_formatted = 0) AS zero_price_listings
FROM latest GROUP BY 1
"""

HOST_LISTING_COUNT_CHECK = _PRELUDE + """
SELECT scrape_id, host_id_formatted, max(calculated_host_listings_count_formatted) AS reported,
  count(DISTINCT id_formatted) AS actual
FROM typed GROUP BY 1, 2 HAVING max(calculated_host_listings_count_formatted) <> count(DISTINCT id_formatted)
"""

SUPERHOST_SHARE_BY_MARKET = _PRELUDE + f"""
SELECT {_market()} AS market, count(DISTINCT host_id_formatted) AS hosts,
  count(DISTINCT CASE WHEN lower({_trim('host_is_superhost')}) = 't' THEN host_id_formatted END) AS superhosts,
  count(DISTINCT CASE WHEN lower({_trim('host_is_superhost')}) = 't' THEN host_id_formatted END)
    / count(DISTINCT host_id_formatted) AS share
FROM latest GROUP BY 1
"""

LICENSE_GAPS_BY_MARKET = _PRELUDE + f"""
SELECT {_market()} AS market, count(*) AS listings, count(*) FILTER (WHERE requires_license_b) AS requiring,
  count(*) FILTER (WHERE requires_license_b AND (license IS NULL OR {_trim('license')} = '')) AS missing,
  coalesce(list_sort(list(id_formatted) FILTER (WHERE requires_license_b AND (license IS NULL OR {_trim('license')} = ''))),
    []::INTEGER[]) AS missing_ids
FROM latest GROUP BY 1
"""

TOP_RATED_LISTINGS_PER_MARKET = _PRELUDE + f"""
SELECT market, rank::INTEGER AS rank, id_formatted, name, rating, reviews FROM (
  SELECT {_market()} AS market, id_formatted, name, review_scores_rating_formatted AS rating,
    number_of_reviews_formatted AS reviews,
    row_number() OVER (PARTITION BY {_market()} ORDER BY review_scores_rating_formatted DESC,
      number_of_reviews_formatted DESC, id_formatted ASC) AS rank
  FROM latest WHERE number_of_reviews_formatted > 0)
WHERE rank <= 10
"""

PRICE_BY_NEIGHBOURHOOD = _PRELUDE + f"""
SELECT {_market()} AS market, neighbourhood_cleansed, room_type, count(*) AS listings,
  count(*) FILTER (WHERE price_formatted > 0) AS priced,
  avg(price_formatted) FILTER (WHERE price_formatted > 0) AS avg_price,
  min(price_formatted) FILTER (WHERE price_formatted > 0) AS min_price,
  max(price_formatted) FILTER (WHERE price_formatted > 0) AS max_price
FROM latest GROUP BY 1, 2, 3
"""

PRICE_OUTLIERS = _PRELUDE + f"""
, priced AS (SELECT id_formatted, {_market()} AS market, room_type, price_formatted AS price
             FROM latest WHERE price_formatted > 0),
med AS (SELECT market, room_type, median(price) AS median_price FROM priced GROUP BY 1, 2)
SELECT p.id_formatted, p.market, p.room_type, p.price, m.median_price
FROM priced p JOIN med m ON p.market IS NOT DISTINCT FROM m.market AND p.room_type IS NOT DISTINCT FROM m.room_type
WHERE p.price > 3 * m.median_price OR p.price < m.median_price / 3
"""

DUPLICATE_ROWS_REPORT = """
SELECT id, scrape_id, copies FROM (SELECT COLUMNS(*), count(*) AS copies FROM listing_rows GROUP BY ALL)
WHERE copies > 1
"""

LISTINGS_DEDUP = """
SELECT id, scrape_id, host_id, last_scraped, price, availability_30, amenities, description
FROM (SELECT DISTINCT * FROM listing_rows)
"""

MARKET_COUNTS = _PRELUDE + f"""
SELECT {_market()} AS market, scrape_id, count(*) AS rows, count(DISTINCT id_formatted) AS listings
FROM typed GROUP BY 1, 2
"""

AVAILABILITY_TREND_BY_MONTH = _PRELUDE + f"""
SELECT {_market()} AS market, substr(scrape_id, 1, 4) || '-' || substr(scrape_id, 5, 2) AS month, count(*) AS listings,
  avg(availability_30_formatted) AS avg_availability_30, avg(availability_60_formatted) AS avg_availability_60,
  avg(availability_90_formatted) AS avg_availability_90, avg(availability_365_formatted) AS avg_availability_365
FROM per_scrape GROUP BY 1, 2
"""

HOST_RESPONSE_BY_MARKET = _PRELUDE + f"""
SELECT {_market()} AS market, count(*) AS listings,
  avg(CASE WHEN host_response_rate_formatted > 0 THEN host_response_rate_formatted END) AS avg_response_rate,
  count(*) FILTER (WHERE lower({_trim('host_response_time')}) = 'within an hour') / count(*) AS within_hour_share
FROM latest GROUP BY 1
"""

LONG_STAY_SHARE_BY_MARKET = _PRELUDE + f"""
SELECT {_market()} AS market, room_type, count(*) AS listings,
  count(*) FILTER (WHERE minimum_nights_formatted >= 30) AS long_stay,
  count(*) FILTER (WHERE minimum_nights_formatted >= 30) / count(*) AS long_stay_share
FROM latest GROUP BY 1, 2
"""

HOST_CHURN_BY_MARKET = _PRELUDE + f"""
, hosts AS (SELECT DISTINCT {_market()} AS market, scrape_id, host_id_formatted FROM per_scrape),
pairs AS (
  SELECT * FROM (SELECT market, scrape_id, lag(scrape_id) OVER (PARTITION BY market ORDER BY scrape_id) AS previous
                 FROM (SELECT DISTINCT market, scrape_id FROM hosts))
  WHERE previous IS NOT NULL)
SELECT p.market, p.scrape_id, p.previous,
  (SELECT count(*) FROM hosts h WHERE h.market IS NOT DISTINCT FROM p.market AND h.scrape_id = p.scrape_id) AS hosts,
  (SELECT count(*) FROM hosts h WHERE h.market IS NOT DISTINCT FROM p.market AND h.scrape_id = p.scrape_id
     AND NOT EXISTS (SELECT 1 FROM hosts o WHERE o.market IS NOT DISTINCT FROM p.market AND o.scrape_id = p.previous
       AND o.host_id_formatted = h.host_id_formatted)) AS new_hosts,
  (SELECT count(*) FROM hosts o WHERE o.market IS NOT DISTINCT FROM p.market AND o.scrape_id = p.previous
     AND NOT EXISTS (SELECT 1 FROM hosts h WHERE h.market IS NOT DISTINCT FROM p.market AND h.scrape_id = p.scrape_id
       AND h.host_id_formatted = o.host_id_formatted)) AS gone_hosts
FROM pairs p
"""

REVIEW_RECENCY_BY_MARKET = _PRELUDE + f"""
SELECT {_market()} AS market, count(*) AS listings, count(last_review_date) AS reviewed,
  count(*) FILTER (WHERE last_review_date IS NOT NULL AND CAST(strptime(substr(scrape_id, 1, 8), '%Y%m%d') AS DATE) - last_review_date > 365) AS stale_reviews,
  count(*) FILTER (WHERE last_review_date IS NOT NULL AND CAST(strptime(substr(scrape_id, 1, 8), '%Y%m%d') AS DATE) - last_review_date > 365)
    / count(last_review_date) AS stale_share
FROM latest GROUP BY 1
"""

NEIGHBOURHOOD_SUPPLY_CHANGE = _PRELUDE + f"""
, rows_m AS (SELECT {_market()} AS market, neighbourhood_cleansed, id_formatted,
                    substr(scrape_id, 1, 4) || '-' || substr(scrape_id, 5, 2) AS month FROM per_scrape),
market_months AS (SELECT market, max(month) AS latest,
                  strftime(CAST(max(month) || '-01' AS DATE) - INTERVAL 12 MONTH, '%Y-%m') AS year_before
           FROM rows_m GROUP BY 1)
SELECT market, neighbourhood_cleansed, month, listings, if(compared, before, NULL) AS year_before,
  if(compared, listings - before, NULL) AS change
FROM (
  SELECT r.market, r.neighbourhood_cleansed, any_value(l.latest) AS month,
    count(DISTINCT CASE WHEN r.month = l.latest THEN r.id_formatted END) AS listings,
    count(DISTINCT CASE WHEN r.month = l.year_before THEN r.id_formatted END) AS before,
    any_value(EXISTS (SELECT 1 FROM rows_m o WHERE o.market IS NOT DISTINCT FROM l.market AND o.month = l.year_before)) AS compared
  FROM rows_m r JOIN market_months l ON r.market IS NOT DISTINCT FROM l.market
  WHERE r.month = l.latest OR r.month = l.year_before
  GROUP BY r.market, r.neighbourhood_cleansed)
"""

CALENDAR_OCCUPANCY_ESTIMATE = _PRELUDE + f"""
SELECT market, month, count(*) AS pairs, CAST(sum(greatest(0, earlier - later)) AS BIGINT) AS booked_nights
FROM (SELECT {_market()} AS market, substr(scrape_id, 1, 4) || '-' || substr(scrape_id, 5, 2) AS month,
        availability_30_formatted AS later,
        lag(availability_30_formatted) OVER (PARTITION BY id_formatted ORDER BY scrape_id) AS earlier
      FROM per_scrape)
WHERE earlier IS NOT NULL GROUP BY ALL
"""

LICENSE_GAP_LISTINGS = _PRELUDE + f"""
SELECT id_formatted, trim(market) AS market, host_id_formatted
FROM latest WHERE requires_license_b AND (license IS NULL OR {_trim("license")} = '')
"""

BEST_OFFERS_BY_MARKET = _PRELUDE + """,
kept AS (
  SELECT trim(market) AS market, id_formatted, price_formatted AS price, review_scores_rating_formatted AS rating,
    accommodates_formatted AS accommodates
  FROM latest WHERE price_formatted > 0 AND review_scores_rating_formatted > 0)
SELECT * FROM kept a WHERE NOT EXISTS (
  FROM kept b WHERE a.market IS NOT DISTINCT FROM b.market
    AND b.price <= a.price AND b.rating >= a.rating AND b.accommodates >= a.accommodates
    AND (b.price < a.price OR b.rating > a.rating OR b.accommodates > a.accommodates))
"""

_DISTANCE_KM = (
    "2 * 6371 * asin(least(1.0, sqrt(pow(sin(radians(b.{lat} - a.{lat}) / 2), 2) "
    "+ cos(radians(a.{lat})) * cos(radians(b.{lat})) * pow(sin(radians(b.{lon} - a.{lon}) / 2), 2))))"
).format(lat="latitude_formatted", lon="longitude_formatted")

PRICE_COMPARABLES = _PRELUDE + f""",
kept AS (SELECT * FROM latest WHERE abs(latitude_formatted) <= 90 AND abs(longitude_formatted) <= 180),
pairs AS (
  SELECT a.id_formatted, b.id_formatted AS comparable_id, {_DISTANCE_KM} AS distance_km, b.price_formatted AS comparable_price
  FROM kept a JOIN kept b ON a.id_formatted <> b.id_formatted AND b.price_formatted > 0
    AND a.room_type IS NOT DISTINCT FROM b.room_type AND a.accommodates_formatted = b.accommodates_formatted)
SELECT id_formatted, CAST(row_number() OVER (PARTITION BY id_formatted ORDER BY distance_km, comparable_id) AS INTEGER) AS rank,
  comparable_id, distance_km, comparable_price
FROM pairs QUALIFY rank <= 5
"""

RELISTED_LISTINGS = _PRELUDE.replace("FROM listing_rows", "FROM partner_rows") + f""",
ends AS (
  SELECT *, list_distinct(list_filter(regexp_split_to_array(lower(description), '[^\\p{{L}}\\p{{N}}]+'), lambda w: w <> '')) AS words,
    row_number() OVER (PARTITION BY id_formatted ORDER BY scrape_id) = 1 AS is_first,
    row_number() OVER (PARTITION BY id_formatted ORDER BY scrape_id DESC) = 1 AS is_last
  FROM per_scrape),
pairs AS (
  SELECT b.id_formatted, a.id_formatted AS previous_id, a.scrape_id AS last_seen, b.scrape_id AS back_since,
    len(list_intersect(a.words, b.words)) AS shared, len(a.words) + len(b.words) - shared AS every
  FROM ends a JOIN ends b ON a.is_last AND b.is_first AND a.scrape_id < b.scrape_id AND {_DISTANCE_KM} <= 0.3)
SELECT id_formatted, previous_id, shared / every AS similarity, last_seen, back_since
FROM pairs WHERE shared > 0 AND 10 * shared >= 6 * every
QUALIFY row_number() OVER (PARTITION BY id_formatted ORDER BY similarity DESC, last_seen DESC, previous_id) = 1
"""

LISTING_SURVIVAL_BY_MARKET = _PRELUDE + """,
lives AS (
  SELECT trim(l.market) AS market, max(t.scrape_id) AS last_scrape, min(t.scrape_id) AS first_scrape
  FROM latest l JOIN typed t USING (id_formatted) GROUP BY l.id_formatted, l.market),
ages AS (
  SELECT market, left(last_scrape, 6) < max(left(last_scrape, 6)) OVER (PARTITION BY market) AS gone,
    CAST(datediff('month', strptime(left(first_scrape, 6), '%Y%m'), strptime(left(last_scrape, 6), '%Y%m')) AS INTEGER) AS age_months
  FROM lives),
counts AS (
  SELECT market, age_months, count(*) FILTER (gone) AS delisted,
    CAST(sum(count(*)) OVER (PARTITION BY market ORDER BY age_months DESC) AS BIGINT) AS at_risk
  FROM ages GROUP BY market, age_months)
SELECT market, age_months, at_risk, delisted, (
    SELECT product(1 - b.delisted / b.at_risk) FROM counts b
    WHERE a.market IS NOT DISTINCT FROM b.market AND b.age_months <= a.age_months) AS survival
FROM counts a WHERE delisted > 0
"""

PRICE_AT_REVIEW = _PRELUDE + """,
reviews AS (SELECT DISTINCT id_formatted, last_review_date AS review_date FROM per_scrape WHERE last_review_date IS NOT NULL)
SELECT r.id_formatted, review_date, arg_max(price_formatted, scrape_id) AS price, max(scrape_id) AS priced_in
FROM reviews r LEFT JOIN per_scrape p
  ON r.id_formatted = p.id_formatted AND price_formatted > 0 AND left(scrape_id, 8) <= strftime(review_date, '%Y%m%d')
GROUP BY r.id_formatted, review_date
"""

COLUMN_RULE_PROPOSAL = f"""
WITH cells AS (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM listing_rows) ON COLUMNS(*) INTO NAME raw_name VALUE v),
filled AS (SELECT raw_name, v, {_trim("v")} AS t, {_digits("v")} AS d FROM cells WHERE {_trim("v")} <> ''),
counts AS (
  SELECT raw_name, count(*) AS filled, count(*) FILTER (lower(t) IN ('t', 'f')) AS flag,
    count(*) FILTER (regexp_matches(d, '^[+-]?[0-9]+$') AND TRY_CAST(d AS INTEGER) IS NOT NULL) AS int,
    count(*) FILTER (regexp_matches(d, {_DOUBLE_RE})) AS decimal, count({_date("v")}) AS date,
    count(*) FILTER (t LIKE '{{%}}') AS brace, count(*) FILTER (t LIKE '[%]') AS bracket
  FROM filled GROUP BY raw_name),
named AS (SELECT column_name AS raw_name FROM (DESCRIBE listing_rows)),
proposed AS (
  SELECT raw_name, coalesce(filled, 0) AS filled, CASE
    WHEN 10 * flag >= 9 * filled THEN {{'rule': 'flag', 'n': flag}} WHEN 10 * int >= 9 * filled THEN {{'rule': 'int', 'n': int}}
    WHEN 10 * decimal >= 9 * filled THEN {{'rule': 'decimal', 'n': decimal}} WHEN 10 * date >= 9 * filled THEN {{'rule': 'date', 'n': date}}
    WHEN 10 * brace >= 9 * filled THEN {{'rule': 'brace', 'n': brace}} WHEN 10 * bracket >= 9 * filled THEN {{'rule': 'bracket', 'n': bracket}}
    ELSE {{'rule': 'text', 'n': coalesce(filled, 0)}} END AS p
  FROM named LEFT JOIN counts USING (raw_name))
SELECT raw_name, filled, p.rule AS proposed_rule, p.n AS fitting, rule AS current_rule
FROM proposed LEFT JOIN column_rules USING (raw_name)
"""

DELISTING_ALERTS = _PRELUDE + """,
scrapes AS (
  SELECT *, lead(last_seen) OVER (PARTITION BY market ORDER BY last_seen) AS missed
  FROM (SELECT DISTINCT trim(market) AS market, scrape_id AS last_seen FROM typed WHERE trim(market) <> ''))
SELECT DISTINCT s.market, id_formatted, last_seen, missed, (
    SELECT min(scrape_id) FROM typed later WHERE later.id_formatted = t.id_formatted AND later.scrape_id > missed) AS returned
FROM (SELECT *, trim(market) AS place FROM typed) t JOIN scrapes s ON t.place = s.market AND scrape_id = last_seen
WHERE missed IS NOT NULL AND NOT EXISTS (FROM typed again WHERE again.id_formatted = t.id_formatted AND again.scrape_id = missed)
"""

FEED_FORMAT_DRIFT = """
WITH cells AS (
  UNPIVOT (SELECT left(scrape_id, 4) || '-' || scrape_id[5:6] AS month, COLUMNS(*)::VARCHAR FROM listing_rows)
  ON COLUMNS(* EXCLUDE month) INTO NAME raw_name VALUE v),
filled AS (
  SELECT raw_name, month, regexp_replace(v, '[0-9]+', '9', 'g') AS shape, count(*) AS n
  FROM cells JOIN column_rules USING (raw_name) WHERE rule IN ('int', 'decimal', 'coord', 'date', 'flag') GROUP BY ALL),
months AS (
  SELECT month, count(*) AS total, lag(month) OVER (ORDER BY month) AS previous_month
  FROM (SELECT left(scrape_id, 4) || '-' || scrape_id[5:6] AS month FROM listing_rows) GROUP BY month),
shapes AS (
  FROM filled UNION ALL
  SELECT c.raw_name, m.month, NULL, total - coalesce((SELECT sum(n) FROM filled f WHERE f.raw_name = c.raw_name AND f.month = m.month), 0)
  FROM column_rules c, months m WHERE rule IN ('int', 'decimal', 'coord', 'date', 'flag')),
kept AS (SELECT raw_name, month, shape, n, n / total AS share FROM shapes JOIN months USING (month) WHERE n > 0),
pairs AS (
  SELECT raw_name, m.month, m.previous_month, k.shape, k.n, k.share, 0 AS old FROM kept k JOIN months m USING (month) WHERE m.previous_month IS NOT NULL
  UNION ALL SELECT raw_name, m.month, m.previous_month, k.shape, 0, -k.share, 1 FROM kept k JOIN months m ON k.month = m.previous_month)
SELECT raw_name, month, previous_month, sum(abs(change)) / 2 AS drift, CAST(coalesce(sum(n) FILTER (old = 0), 0) AS BIGINT) AS new_values
FROM (SELECT raw_name, month, previous_month, shape, sum(share) AS change, sum(n) AS n, max(old) AS old FROM pairs GROUP BY ALL)
GROUP BY ALL
"""


def _released(factor: int, source: str) -> str:
    cells = f"CAST(floor(latitude_formatted * {factor}) AS INTEGER) AS lat_cell, CAST(floor(longitude_formatted * {factor}) AS INTEGER) AS lon_cell"
    return f"""squares{factor} AS (SELECT *, {cells} FROM {source}),
tried{factor} AS (
  SELECT *, (SELECT count(DISTINCT host_id_formatted) FROM squares{factor} b WHERE a.lat_cell = b.lat_cell AND a.lon_cell = b.lon_cell) >= 5 AS shared
  FROM squares{factor} a),
left{factor} AS (SELECT * EXCLUDE (lat_cell, lon_cell, shared) FROM tried{factor} WHERE NOT shared)"""


PUBLIC_LISTINGS_RELEASE = (
    _PRELUDE + ", kept AS (SELECT * FROM latest WHERE abs(latitude_formatted) <= 90 AND abs(longitude_formatted) <= 180),\n"
    + ",\n".join(_released(f, s) for f, s in ((1000, "kept"), (100, "left1000"), (10, "left100"), (1, "left10")))
    + "\n" + " UNION ALL ".join(
        f"SELECT {f} AS factor, lat_cell, lon_cell, room_type, accommodates_formatted AS accommodates, price_formatted AS price FROM tried{f} WHERE shared"
        for f in (1000, 100, 10, 1)
    )
)

# Query name -> statement, for every job with a plain-SQL statement of its result.
BY_QUERY = {
    "calendar_occupancy_estimate": CALENDAR_OCCUPANCY_ESTIMATE,
    "normalize_decimal": NORMALIZE_DECIMAL,
    "normalize_int": NORMALIZE_INT,
    "normalize_coord": NORMALIZE_COORD,
    "normalize_date": NORMALIZE_DATE,
    "normalize_brace_list": NORMALIZE_BRACE_LIST,
    "normalize_bracket_list": NORMALIZE_BRACKET_LIST,
    "normalize_flag": NORMALIZE_FLAG,
    "fill_null_defaults": FILL_NULL_DEFAULTS,
    "derive_typed_columns": DERIVE_TYPED_COLUMNS,
    "project_ordered": TYPED_LISTING_COLUMNS,
    "project_renamed": PROJECT_RENAMED,
    "explode_list": EXPLODE_LIST,
    "preview_rows": PREVIEW_ROWS,
    "listings_load": TYPED_LISTING_COLUMNS,
    "amenity_mapping_load": AMENITY_MAPPING,
    "load_audit": LOAD_AUDIT,
    "table_full_refresh": TYPED_LISTING_COLUMNS,
    "table_sql_scan": TYPED_LISTING_COLUMNS,
    "listing_snapshot_archive": TYPED_LISTING_COLUMNS,
    "latest_listing_state": LATEST_LISTING_STATE,
    "listings_stream_upsert": LATEST_LISTING_STATE,
    "market_counts_stream": MARKET_COUNTS,
    "availability_by_room_type": AVAILABILITY_BY_ROOM_TYPE,
    "review_scores_by_market": REVIEW_SCORES_BY_MARKET,
    "monthly_market_supply": MONTHLY_MARKET_SUPPLY,
    "price_change_history": PRICE_CHANGE_HISTORY,
    "listing_scrape_diff": LISTING_SCRAPE_DIFF,
    "market_price_index": MARKET_PRICE_INDEX,
    "listing_lifetime": LISTING_LIFETIME,
    "column_null_profile": COLUMN_NULL_PROFILE,
    "date_parse_failures": DATE_PARSE_FAILURES,
    "coordinate_range_check": COORDINATE_RANGE_CHECK,
    "review_activity_by_month": REVIEW_ACTIVITY_BY_MONTH,
    "host_verification_mapping": HOST_VERIFICATION_MAPPING,
    "amenity_count_per_listing": AMENITY_COUNT_PER_LISTING,
    "amenity_frequency": AMENITY_FREQUENCY,
    "amenity_top_by_market": AMENITY_TOP_BY_MARKET,
    "host_portfolio": HOST_PORTFOLIO,
    "host_listing_count_check": HOST_LISTING_COUNT_CHECK,
    "superhost_share_by_market": SUPERHOST_SHARE_BY_MARKET,
    "license_gaps_by_market": LICENSE_GAPS_BY_MARKET,
    "top_rated_listings_per_market": TOP_RATED_LISTINGS_PER_MARKET,
    "price_by_neighbourhood": PRICE_BY_NEIGHBOURHOOD,
    "price_outliers": PRICE_OUTLIERS,
    "duplicate_rows_report": DUPLICATE_ROWS_REPORT,
    "listings_dedup": LISTINGS_DEDUP,
    "availability_trend_by_month": AVAILABILITY_TREND_BY_MONTH,
    "host_response_by_market": HOST_RESPONSE_BY_MARKET,
    "long_stay_share_by_market": LONG_STAY_SHARE_BY_MARKET,
    "host_churn_by_market": HOST_CHURN_BY_MARKET,
    "review_recency_by_market": REVIEW_RECENCY_BY_MARKET,
    "neighbourhood_supply_change": NEIGHBOURHOOD_SUPPLY_CHANGE,
    "delisting_alerts_stream": DELISTING_ALERTS,
    "feed_format_drift": FEED_FORMAT_DRIFT,
    "public_listings_release": PUBLIC_LISTINGS_RELEASE,
    "license_gap_listings": LICENSE_GAP_LISTINGS,
    "best_offers_by_market": BEST_OFFERS_BY_MARKET,
    "price_comparables": PRICE_COMPARABLES,
    "relisted_listings": RELISTED_LISTINGS,
    "listing_survival_by_market": LISTING_SURVIVAL_BY_MARKET,
    "price_at_review": PRICE_AT_REVIEW,
    "column_rule_proposal": COLUMN_RULE_PROPOSAL,
}
