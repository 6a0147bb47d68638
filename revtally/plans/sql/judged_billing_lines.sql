-- Every billing export line with its typed values and what the load does with it.
WITH split AS (
    SELECT *,
        regexp_full_match(raw_line || ',', '(("(?:[^"]|"")*"|[^",]*),){9}') AS well_formed,
        [nullif(if(x LIKE '"%', replace(x[2:-2], '""', '"'), x), '')
            FOR x IN regexp_extract_all(raw_line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)] AS f
    FROM billing_csv_lines
),
typed AS (
    SELECT *,
        line_no <> 1 AND well_formed
            AND list_count([f[1], f[2], f[5], f[7], f[8]]) = 5
            AND false NOT IN [x FOR x IN
                [length(f[1]) <= 50, length(f[2]) <= 50, length(f[3]) <= 100,
                    length(f[4]) <= 50, length(f[7]) <= 20]
                || [regexp_full_match(a, '-?[0-9]{1,8}([.][0-9]{1,2})?') FOR a IN f[5:6]]
                || [(d >= '0001' AND length(d) = 10 AND try_cast(d AS DATE)::TEXT = d) IS TRUE
                    FOR d IN f[8:9] IF d IS NOT NULL]
                IF x IS NOT NULL] AS valid,
        {'subscription_id': f[1], 'customer_id': f[2], 'customer_name': f[3], 'plan_name': f[4],
            'mrr_amount': try_cast(f[5] AS DECIMAL(10, 2)),
            'previous_mrr': try_cast(f[6] AS DECIMAL(10, 2)),
            'status': f[7],
            'start_date': try_cast(f[8] AS DATE), 'end_date': try_cast(f[9] AS DATE)} AS record
    FROM split
)
SELECT file_name, record,
    CASE
        WHEN line_no = 1 THEN 'header'
        WHEN NOT well_formed THEN 'malformed'
        WHEN NOT valid THEN 'invalid'
        WHEN count(DISTINCT record) OVER (PARTITION BY valid, f[1]) > 1 THEN 'conflict'
        ELSE 'accepted'
    END AS outcome
FROM typed
