-- The accepted snapshot records.
WITH split AS (
    SELECT *,
        regexp_full_match(raw_line || ',', '(("(?:[^"]|"")*"|[^",]*),){21}') AS well_formed,
        [nullif(if(x LIKE '"%', replace(x[2:-2], '""', '"'), x), '')
            FOR x IN regexp_extract_all(raw_line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)] AS f
    FROM snapshot_csv_lines
),
records AS (
    SELECT DISTINCT f[1] AS customer_id, f[2] AS gender,
        try_cast(f[3] AS TINYINT) AS senior_citizen, f[4] AS partner, f[5] AS dependents,
        try_cast(f[6] AS INT) AS tenure, f[7] AS phone_service, f[8] AS multiple_lines,
        f[9] AS internet_service, f[10] AS online_security, f[11] AS online_backup,
        f[12] AS device_protection, f[13] AS tech_support, f[14] AS streaming_tv,
        f[15] AS streaming_movies, f[16] AS contract, f[17] AS paperless_billing,
        f[18] AS payment_method, try_cast(f[19] AS DECIMAL(8, 2)) AS monthly_charges,
        f[20] AS total_charges, f[21] AS churn
    FROM split
    WHERE line_no <> 1 AND well_formed AND length(f[1]) <= 50
        AND coalesce(length(f[2]), 0) <= 10
        AND coalesce(length(f[18]), 0) <= 40
        AND [x FOR x IN list_select(f, [4, 5, 7, 17, 21]) IF length(x) > 5] = []
        AND [x FOR x IN f[8:16] || f[20:20] IF length(x) > 20] = []
        AND (f[3] IS NULL OR regexp_full_match(f[3], '-?[0-9]+') AND senior_citizen IS NOT NULL)
        AND (f[6] IS NULL OR regexp_full_match(f[6], '-?[0-9]+') AND tenure IS NOT NULL)
        AND (f[19] IS NULL OR regexp_full_match(f[19], '-?[0-9]{1,6}([.][0-9]{1,2})?'))
)
FROM records
QUALIFY count(*) OVER (PARTITION BY customer_id) = 1
