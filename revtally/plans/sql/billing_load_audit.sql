-- Each billing export's lines by outcome.
-- uses: judged_billing_lines
SELECT file_name, count(*) AS total_lines,
    count(*) FILTER (outcome = 'header') AS header_lines,
    count(*) FILTER (outcome = 'malformed') AS malformed_lines,
    count(*) FILTER (outcome = 'invalid') AS invalid_lines,
    count(*) FILTER (outcome = 'conflict') AS conflict_lines,
    count(*) FILTER (outcome = 'accepted') AS accepted_lines
FROM judged_billing_lines
GROUP BY ALL
