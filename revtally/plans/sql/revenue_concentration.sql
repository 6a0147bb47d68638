-- Year-end payers in a hundred bands by balance.
-- uses: monthly_balances
WITH ranked AS (
    SELECT year(mrr_month)::INT AS mrr_year, closing,
        ceil(100 * row_number() OVER (PARTITION BY mrr_month ORDER BY closing DESC)
            / count(*) OVER (PARTITION BY mrr_month))::INT AS band
    FROM monthly_balances
    WHERE closing > 0
        AND (month(mrr_month) = 12 OR mrr_month = (SELECT max(mrr_month) FROM monthly_balances))
),
bands AS (
    SELECT mrr_year, band, count(*) AS customers, sum(closing)::DECIMAL(18, 2) AS band_mrr
    FROM ranked
    GROUP BY ALL
)
SELECT *,
    (100000 * (100 * sum(band_mrr) OVER (one_year ORDER BY band))::BIGINT
        // nullif((100 * sum(band_mrr) OVER one_year)::BIGINT, 0) * 0.001)::DECIMAL(18, 2)
        AS cumulative_share_pct
FROM bands
WINDOW one_year AS (PARTITION BY mrr_year)
