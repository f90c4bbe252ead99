-- Per nation and order year: total and mean order value from whole cents.
WITH o AS (
    SELECT o_custkey, year(o_orderdate) AS year, CAST(round(o_totalprice * 100) AS BIGINT) AS cents
    FROM orders WHERE o_totalprice IS NOT NULL AND o_orderdate IS NOT NULL
)
SELECT n.n_nationkey, n.n_name, o.year,
    sum(o.cents) / 1e9 AS total, sum(o.cents) / count(*) / 1e7 AS mean
FROM o JOIN customer c ON o.o_custkey = c.c_custkey JOIN nation n ON c.c_nationkey = n.n_nationkey
GROUP BY n.n_nationkey, n.n_name, o.year
