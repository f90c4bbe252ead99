-- Panel keeping group rows and unlisted areas.
WITH long_co2 AS (
    SELECT country_name, CAST(substr(col, 2) AS INTEGER) AS year,
        CASE WHEN isnan(v) THEN NULL ELSE v END AS co2
    FROM (SELECT country_name, y1960, y1961, y1962, y1963, y1964, y1965, y1966, y1967, y1968, y1969, y1970, y1971, y1972, y1973, y1974, y1975, y1976, y1977, y1978, y1979, y1980, y1981, y1982, y1983, y1984, y1985, y1986, y1987, y1988, y1989, y1990, y1991, y1992, y1993, y1994, y1995, y1996, y1997, y1998, y1999, y2000, y2001, y2002, y2003, y2004, y2005, y2006, y2007, y2008, y2009, y2010, y2011, y2012, y2013, y2014, y2015, y2016, y2017, y2018, y2019 FROM emission_wide) UNPIVOT INCLUDE NULLS (v FOR col IN (y1960, y1961, y1962, y1963, y1964, y1965, y1966, y1967, y1968, y1969, y1970, y1971, y1972, y1973, y1974, y1975, y1976, y1977, y1978, y1979, y1980, y1981, y1982, y1983, y1984, y1985, y1986, y1987, y1988, y1989, y1990, y1991, y1992, y1993, y1994, y1995, y1996, y1997, y1998, y1999, y2000, y2001, y2002, y2003, y2004, y2005, y2006, y2007, y2008, y2009, y2010, y2011, y2012, y2013, y2014, y2015, y2016, y2017, y2018, y2019))
),
nonzero_co2 AS (
    SELECT * FROM long_co2 WHERE co2 IS DISTINCT FROM 0.0
),
co2_global AS (
    SELECT country_name, year,
        last_value(co2 IGNORE NULLS) OVER (ORDER BY country_name, year, co2 NULLS LAST ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS co2
    FROM nonzero_co2
),
long_gdp AS (
    SELECT country_name, CAST(substr(col, 2) AS INTEGER) AS year,
        CASE WHEN isnan(v) THEN NULL ELSE v / 10000.0 END AS gdp
    FROM (SELECT country_name, y1960, y1961, y1962, y1963, y1964, y1965, y1966, y1967, y1968, y1969, y1970, y1971, y1972, y1973, y1974, y1975, y1976, y1977, y1978, y1979, y1980, y1981, y1982, y1983, y1984, y1985, y1986, y1987, y1988, y1989, y1990, y1991, y1992, y1993, y1994, y1995, y1996, y1997, y1998, y1999, y2000, y2001, y2002, y2003, y2004, y2005, y2006, y2007, y2008, y2009, y2010, y2011, y2012, y2013, y2014, y2015, y2016, y2017, y2018, y2019 FROM output_wide) UNPIVOT INCLUDE NULLS (v FOR col IN (y1960, y1961, y1962, y1963, y1964, y1965, y1966, y1967, y1968, y1969, y1970, y1971, y1972, y1973, y1974, y1975, y1976, y1977, y1978, y1979, y1980, y1981, y1982, y1983, y1984, y1985, y1986, y1987, y1988, y1989, y1990, y1991, y1992, y1993, y1994, y1995, y1996, y1997, y1998, y1999, y2000, y2001, y2002, y2003, y2004, y2005, y2006, y2007, y2008, y2009, y2010, y2011, y2012, y2013, y2014, y2015, y2016, y2017, y2018, y2019))
),
nonzero_gdp AS (
    SELECT * FROM long_gdp WHERE gdp IS DISTINCT FROM 0.0
),
gdp_global AS (
    SELECT * FROM (
        SELECT country_name, year,
            last_value(gdp IGNORE NULLS) OVER (ORDER BY country_name, year, gdp NULLS LAST ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS gdp
        FROM nonzero_gdp
    ) WHERE gdp IS NOT NULL
),
joined AS (
    SELECT c.country_name AS country, c.year, c.co2, g.gdp
    FROM co2_global c JOIN gdp_global g ON c.country_name = g.country_name AND c.year = g.year
),
numbered AS (
    SELECT row_number() OVER (ORDER BY country, year, co2 NULLS LAST, gdp) - 1 AS "index", country, year, co2, gdp
    FROM joined
)
SELECT "index", country, year, co2, gdp FROM numbered WHERE co2 IS NOT NULL
