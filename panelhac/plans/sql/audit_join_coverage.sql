-- Codes on the map against codes resolved from panel names.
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
names AS (
    SELECT DISTINCT country FROM valid
),
by_name AS (
    SELECT lower(name) AS k, min(alpha_3) AS c FROM area_codes GROUP BY 1
),
by_common AS (
    SELECT lower(common_name) AS k, min(alpha_3) AS c FROM area_codes WHERE common_name IS NOT NULL GROUP BY 1
),
by_override AS (
    SELECT name AS k, min(alpha_3) AS c FROM name_overrides GROUP BY 1
),
resolved AS (
    SELECT n.country,
        coalesce(a.c, b.c, o.c) AS alpha_3,
        CASE WHEN a.c IS NOT NULL THEN 'name' WHEN b.c IS NOT NULL THEN 'common_name'
             WHEN o.c IS NOT NULL THEN 'override' END AS matched_by
    FROM names n
    LEFT JOIN by_name a ON lower(n.country) = a.k
    LEFT JOIN by_common b ON lower(n.country) = b.k
    LEFT JOIN by_override o ON n.country = o.k
),
l AS (SELECT DISTINCT iso_a3 FROM world_areas WHERE pop_est > 0 AND name IS DISTINCT FROM 'Antarctica'),
r AS (SELECT DISTINCT alpha_3 AS iso_a3 FROM resolved WHERE alpha_3 IS NOT NULL)
SELECT coalesce(l.iso_a3, r.iso_a3) AS iso_a3,
    CASE WHEN l.iso_a3 IS NOT NULL AND r.iso_a3 IS NOT NULL THEN 'both'
         WHEN l.iso_a3 IS NOT NULL THEN 'left_only' ELSE 'right_only' END AS side
FROM l FULL OUTER JOIN r ON l.iso_a3 = r.iso_a3
