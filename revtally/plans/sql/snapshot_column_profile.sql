-- Missing, blank, padded and distinct values per snapshot column.
WITH cells AS (
    SELECT *, count(content) OVER (PARTITION BY column_name, content) AS frequency
    FROM (SELECT COLUMNS(*)::TEXT FROM customer_snapshot)
        UNPIVOT INCLUDE NULLS (content FOR column_name IN (COLUMNS(*)))
)
SELECT column_name,
    count(*) FILTER (frequency = 0) AS null_values,
    count(*) FILTER (trim(content, ' ') = '') AS blank_values,
    count(*) FILTER (trim(content, ' ') <> '' AND (content LIKE ' %' OR content LIKE '% '))
        AS padded_values,
    count(DISTINCT content) AS distinct_values,
    first(content ORDER BY frequency DESC, content) AS top_value,
    coalesce(max(frequency), 0) AS top_value_rows
FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM customer_snapshot) ON COLUMNS(*)
    INTO NAME column_name VALUE filled)
LEFT JOIN cells USING (column_name)
GROUP BY ALL
