-- Missing cells (null or NaN) per column of both wide tables, plus a total per table.
WITH e AS (
    UNPIVOT (SELECT
    count(*) FILTER (WHERE country_name IS NULL) AS country_name,
    count(*) FILTER (WHERE y1960 IS NULL OR isnan(y1960)) AS y1960,
    count(*) FILTER (WHERE y1961 IS NULL OR isnan(y1961)) AS y1961,
    count(*) FILTER (WHERE y1962 IS NULL OR isnan(y1962)) AS y1962,
    count(*) FILTER (WHERE y1963 IS NULL OR isnan(y1963)) AS y1963,
    count(*) FILTER (WHERE y1964 IS NULL OR isnan(y1964)) AS y1964,
    count(*) FILTER (WHERE y1965 IS NULL OR isnan(y1965)) AS y1965,
    count(*) FILTER (WHERE y1966 IS NULL OR isnan(y1966)) AS y1966,
    count(*) FILTER (WHERE y1967 IS NULL OR isnan(y1967)) AS y1967,
    count(*) FILTER (WHERE y1968 IS NULL OR isnan(y1968)) AS y1968,
    count(*) FILTER (WHERE y1969 IS NULL OR isnan(y1969)) AS y1969,
    count(*) FILTER (WHERE y1970 IS NULL OR isnan(y1970)) AS y1970,
    count(*) FILTER (WHERE y1971 IS NULL OR isnan(y1971)) AS y1971,
    count(*) FILTER (WHERE y1972 IS NULL OR isnan(y1972)) AS y1972,
    count(*) FILTER (WHERE y1973 IS NULL OR isnan(y1973)) AS y1973,
    count(*) FILTER (WHERE y1974 IS NULL OR isnan(y1974)) AS y1974,
    count(*) FILTER (WHERE y1975 IS NULL OR isnan(y1975)) AS y1975,
    count(*) FILTER (WHERE y1976 IS NULL OR isnan(y1976)) AS y1976,
    count(*) FILTER (WHERE y1977 IS NULL OR isnan(y1977)) AS y1977,
    count(*) FILTER (WHERE y1978 IS NULL OR isnan(y1978)) AS y1978,
    count(*) FILTER (WHERE y1979 IS NULL OR isnan(y1979)) AS y1979,
    count(*) FILTER (WHERE y1980 IS NULL OR isnan(y1980)) AS y1980,
    count(*) FILTER (WHERE y1981 IS NULL OR isnan(y1981)) AS y1981,
    count(*) FILTER (WHERE y1982 IS NULL OR isnan(y1982)) AS y1982,
    count(*) FILTER (WHERE y1983 IS NULL OR isnan(y1983)) AS y1983,
    count(*) FILTER (WHERE y1984 IS NULL OR isnan(y1984)) AS y1984,
    count(*) FILTER (WHERE y1985 IS NULL OR isnan(y1985)) AS y1985,
    count(*) FILTER (WHERE y1986 IS NULL OR isnan(y1986)) AS y1986,
    count(*) FILTER (WHERE y1987 IS NULL OR isnan(y1987)) AS y1987,
    count(*) FILTER (WHERE y1988 IS NULL OR isnan(y1988)) AS y1988,
    count(*) FILTER (WHERE y1989 IS NULL OR isnan(y1989)) AS y1989,
    count(*) FILTER (WHERE y1990 IS NULL OR isnan(y1990)) AS y1990,
    count(*) FILTER (WHERE y1991 IS NULL OR isnan(y1991)) AS y1991,
    count(*) FILTER (WHERE y1992 IS NULL OR isnan(y1992)) AS y1992,
    count(*) FILTER (WHERE y1993 IS NULL OR isnan(y1993)) AS y1993,
    count(*) FILTER (WHERE y1994 IS NULL OR isnan(y1994)) AS y1994,
    count(*) FILTER (WHERE y1995 IS NULL OR isnan(y1995)) AS y1995,
    count(*) FILTER (WHERE y1996 IS NULL OR isnan(y1996)) AS y1996,
    count(*) FILTER (WHERE y1997 IS NULL OR isnan(y1997)) AS y1997,
    count(*) FILTER (WHERE y1998 IS NULL OR isnan(y1998)) AS y1998,
    count(*) FILTER (WHERE y1999 IS NULL OR isnan(y1999)) AS y1999,
    count(*) FILTER (WHERE y2000 IS NULL OR isnan(y2000)) AS y2000,
    count(*) FILTER (WHERE y2001 IS NULL OR isnan(y2001)) AS y2001,
    count(*) FILTER (WHERE y2002 IS NULL OR isnan(y2002)) AS y2002,
    count(*) FILTER (WHERE y2003 IS NULL OR isnan(y2003)) AS y2003,
    count(*) FILTER (WHERE y2004 IS NULL OR isnan(y2004)) AS y2004,
    count(*) FILTER (WHERE y2005 IS NULL OR isnan(y2005)) AS y2005,
    count(*) FILTER (WHERE y2006 IS NULL OR isnan(y2006)) AS y2006,
    count(*) FILTER (WHERE y2007 IS NULL OR isnan(y2007)) AS y2007,
    count(*) FILTER (WHERE y2008 IS NULL OR isnan(y2008)) AS y2008,
    count(*) FILTER (WHERE y2009 IS NULL OR isnan(y2009)) AS y2009,
    count(*) FILTER (WHERE y2010 IS NULL OR isnan(y2010)) AS y2010,
    count(*) FILTER (WHERE y2011 IS NULL OR isnan(y2011)) AS y2011,
    count(*) FILTER (WHERE y2012 IS NULL OR isnan(y2012)) AS y2012,
    count(*) FILTER (WHERE y2013 IS NULL OR isnan(y2013)) AS y2013,
    count(*) FILTER (WHERE y2014 IS NULL OR isnan(y2014)) AS y2014,
    count(*) FILTER (WHERE y2015 IS NULL OR isnan(y2015)) AS y2015,
    count(*) FILTER (WHERE y2016 IS NULL OR isnan(y2016)) AS y2016,
    count(*) FILTER (WHERE y2017 IS NULL OR isnan(y2017)) AS y2017,
    count(*) FILTER (WHERE y2018 IS NULL OR isnan(y2018)) AS y2018,
    count(*) FILTER (WHERE y2019 IS NULL OR isnan(y2019)) AS y2019
    FROM emission_wide) ON COLUMNS(*) INTO NAME column_name VALUE n_missing
),
o AS (
    UNPIVOT (SELECT
    count(*) FILTER (WHERE country_name IS NULL) AS country_name,
    count(*) FILTER (WHERE code IS NULL) AS code,
    count(*) FILTER (WHERE y1960 IS NULL OR isnan(y1960)) AS y1960,
    count(*) FILTER (WHERE y1961 IS NULL OR isnan(y1961)) AS y1961,
    count(*) FILTER (WHERE y1962 IS NULL OR isnan(y1962)) AS y1962,
    count(*) FILTER (WHERE y1963 IS NULL OR isnan(y1963)) AS y1963,
    count(*) FILTER (WHERE y1964 IS NULL OR isnan(y1964)) AS y1964,
    count(*) FILTER (WHERE y1965 IS NULL OR isnan(y1965)) AS y1965,
    count(*) FILTER (WHERE y1966 IS NULL OR isnan(y1966)) AS y1966,
    count(*) FILTER (WHERE y1967 IS NULL OR isnan(y1967)) AS y1967,
    count(*) FILTER (WHERE y1968 IS NULL OR isnan(y1968)) AS y1968,
    count(*) FILTER (WHERE y1969 IS NULL OR isnan(y1969)) AS y1969,
    count(*) FILTER (WHERE y1970 IS NULL OR isnan(y1970)) AS y1970,
    count(*) FILTER (WHERE y1971 IS NULL OR isnan(y1971)) AS y1971,
    count(*) FILTER (WHERE y1972 IS NULL OR isnan(y1972)) AS y1972,
    count(*) FILTER (WHERE y1973 IS NULL OR isnan(y1973)) AS y1973,
    count(*) FILTER (WHERE y1974 IS NULL OR isnan(y1974)) AS y1974,
    count(*) FILTER (WHERE y1975 IS NULL OR isnan(y1975)) AS y1975,
    count(*) FILTER (WHERE y1976 IS NULL OR isnan(y1976)) AS y1976,
    count(*) FILTER (WHERE y1977 IS NULL OR isnan(y1977)) AS y1977,
    count(*) FILTER (WHERE y1978 IS NULL OR isnan(y1978)) AS y1978,
    count(*) FILTER (WHERE y1979 IS NULL OR isnan(y1979)) AS y1979,
    count(*) FILTER (WHERE y1980 IS NULL OR isnan(y1980)) AS y1980,
    count(*) FILTER (WHERE y1981 IS NULL OR isnan(y1981)) AS y1981,
    count(*) FILTER (WHERE y1982 IS NULL OR isnan(y1982)) AS y1982,
    count(*) FILTER (WHERE y1983 IS NULL OR isnan(y1983)) AS y1983,
    count(*) FILTER (WHERE y1984 IS NULL OR isnan(y1984)) AS y1984,
    count(*) FILTER (WHERE y1985 IS NULL OR isnan(y1985)) AS y1985,
    count(*) FILTER (WHERE y1986 IS NULL OR isnan(y1986)) AS y1986,
    count(*) FILTER (WHERE y1987 IS NULL OR isnan(y1987)) AS y1987,
    count(*) FILTER (WHERE y1988 IS NULL OR isnan(y1988)) AS y1988,
    count(*) FILTER (WHERE y1989 IS NULL OR isnan(y1989)) AS y1989,
    count(*) FILTER (WHERE y1990 IS NULL OR isnan(y1990)) AS y1990,
    count(*) FILTER (WHERE y1991 IS NULL OR isnan(y1991)) AS y1991,
    count(*) FILTER (WHERE y1992 IS NULL OR isnan(y1992)) AS y1992,
    count(*) FILTER (WHERE y1993 IS NULL OR isnan(y1993)) AS y1993,
    count(*) FILTER (WHERE y1994 IS NULL OR isnan(y1994)) AS y1994,
    count(*) FILTER (WHERE y1995 IS NULL OR isnan(y1995)) AS y1995,
    count(*) FILTER (WHERE y1996 IS NULL OR isnan(y1996)) AS y1996,
    count(*) FILTER (WHERE y1997 IS NULL OR isnan(y1997)) AS y1997,
    count(*) FILTER (WHERE y1998 IS NULL OR isnan(y1998)) AS y1998,
    count(*) FILTER (WHERE y1999 IS NULL OR isnan(y1999)) AS y1999,
    count(*) FILTER (WHERE y2000 IS NULL OR isnan(y2000)) AS y2000,
    count(*) FILTER (WHERE y2001 IS NULL OR isnan(y2001)) AS y2001,
    count(*) FILTER (WHERE y2002 IS NULL OR isnan(y2002)) AS y2002,
    count(*) FILTER (WHERE y2003 IS NULL OR isnan(y2003)) AS y2003,
    count(*) FILTER (WHERE y2004 IS NULL OR isnan(y2004)) AS y2004,
    count(*) FILTER (WHERE y2005 IS NULL OR isnan(y2005)) AS y2005,
    count(*) FILTER (WHERE y2006 IS NULL OR isnan(y2006)) AS y2006,
    count(*) FILTER (WHERE y2007 IS NULL OR isnan(y2007)) AS y2007,
    count(*) FILTER (WHERE y2008 IS NULL OR isnan(y2008)) AS y2008,
    count(*) FILTER (WHERE y2009 IS NULL OR isnan(y2009)) AS y2009,
    count(*) FILTER (WHERE y2010 IS NULL OR isnan(y2010)) AS y2010,
    count(*) FILTER (WHERE y2011 IS NULL OR isnan(y2011)) AS y2011,
    count(*) FILTER (WHERE y2012 IS NULL OR isnan(y2012)) AS y2012,
    count(*) FILTER (WHERE y2013 IS NULL OR isnan(y2013)) AS y2013,
    count(*) FILTER (WHERE y2014 IS NULL OR isnan(y2014)) AS y2014,
    count(*) FILTER (WHERE y2015 IS NULL OR isnan(y2015)) AS y2015,
    count(*) FILTER (WHERE y2016 IS NULL OR isnan(y2016)) AS y2016,
    count(*) FILTER (WHERE y2017 IS NULL OR isnan(y2017)) AS y2017,
    count(*) FILTER (WHERE y2018 IS NULL OR isnan(y2018)) AS y2018,
    count(*) FILTER (WHERE y2019 IS NULL OR isnan(y2019)) AS y2019
    FROM output_wide) ON COLUMNS(*) INTO NAME column_name VALUE n_missing
)
SELECT 'emission_wide' AS table_name, column_name, CAST(n_missing AS BIGINT) AS n_missing FROM e
UNION ALL SELECT 'emission_wide', '*', CAST(sum(n_missing) AS BIGINT) FROM e
UNION ALL SELECT 'output_wide', column_name, CAST(n_missing AS BIGINT) FROM o
UNION ALL SELECT 'output_wide', '*', CAST(sum(n_missing) AS BIGINT) FROM o
