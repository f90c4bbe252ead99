-- The closest pair of points of every year, ties to the smaller ids.
WITH parsed AS (
    SELECT
        _c0, _c1, _c2, _c3, _c4,
        CASE WHEN regexp_full_match(trim(_c0), '[+-]?[0-9]+') THEN TRY_CAST(trim(_c0) AS BIGINT) END AS "index",
        _c1 AS country,
        CASE WHEN regexp_full_match(trim(_c2), '[+-]?[0-9]+') THEN TRY_CAST(trim(_c2) AS INTEGER) END AS year,
        CASE
            WHEN regexp_full_match(trim(_c3), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(_c3) AS DOUBLE)
            WHEN lower(trim(_c3)) IN ('inf', '+inf', 'infinity', '+infinity') THEN 'inf'::DOUBLE
            WHEN lower(trim(_c3)) IN ('-inf', '-infinity') THEN '-inf'::DOUBLE
            WHEN lower(trim(_c3)) IN ('nan', '+nan', '-nan') THEN 'nan'::DOUBLE
        END AS co2,
        CASE
            WHEN regexp_full_match(trim(_c4), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(_c4) AS DOUBLE)
            WHEN lower(trim(_c4)) IN ('inf', '+inf', 'infinity', '+infinity') THEN 'inf'::DOUBLE
            WHEN lower(trim(_c4)) IN ('-inf', '-infinity') THEN '-inf'::DOUBLE
            WHEN lower(trim(_c4)) IN ('nan', '+nan', '-nan') THEN 'nan'::DOUBLE
        END AS gdp
    FROM panel_text
),
checked AS (
    SELECT *,
        CASE
            WHEN year IS NULL THEN 'year'
            WHEN country IS NULL THEN 'country'
            WHEN co2 IS NULL OR NOT isfinite(co2) THEN 'co2'
            WHEN gdp IS NULL OR NOT isfinite(gdp) THEN 'gdp'
        END AS reason
    FROM parsed
),
valid AS (
    SELECT "index", country, year, co2, gdp FROM checked WHERE reason IS NULL
),
pts AS (
    SELECT year, country, co2, gdp,
        row_number() OVER (PARTITION BY year ORDER BY country, "index" NULLS FIRST, co2, gdp) - 1 AS id
    FROM valid
),
pairs AS (
    SELECT a.year, a.id AS left_id, b.id AS right_id, a.country AS left_country, b.country AS right_country,
        0.5 * ((a.co2 - b.co2) * (a.co2 - b.co2) + (a.gdp - b.gdp) * (a.gdp - b.gdp)) AS cost
    FROM pts a JOIN pts b ON a.year = b.year AND a.id < b.id
)
SELECT year, left_id, right_id, left_country, right_country, cost
FROM pairs
QUALIFY row_number() OVER (PARTITION BY year ORDER BY cost, left_id, right_id) = 1
