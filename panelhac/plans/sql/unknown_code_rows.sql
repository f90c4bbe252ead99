-- Output rows whose code is neither a listed code nor a common name.
WITH code_keys AS (
    SELECT lower(alpha_3) AS k FROM area_codes
    UNION
    SELECT lower(common_name) FROM area_codes WHERE common_name IS NOT NULL
),
listed AS (
    SELECT * FROM output_wide w WHERE EXISTS (SELECT 1 FROM code_keys k WHERE k.k = lower(w.code))
)
SELECT country_name, code FROM output_wide w
WHERE NOT EXISTS (SELECT 1 FROM code_keys k WHERE k.k = lower(w.code))
