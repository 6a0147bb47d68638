-- The dated versions of contract, charges and churn flag.
-- uses: snapshot_states
WITH daily AS (
    FROM snapshot_states
    QUALIFY row_number() OVER (PARTITION BY customer_id, extracted_on ORDER BY update_id DESC) = 1
),
openings AS (
    FROM daily
    QUALIFY (contract, monthly_charges, churn)
        IS DISTINCT FROM lag((contract, monthly_charges, churn))
        OVER (PARTITION BY customer_id ORDER BY extracted_on NULLS FIRST)
)
SELECT customer_id, (row_number() OVER history)::INT AS version_no,
    contract, monthly_charges, churn,
    extracted_on AS valid_from, lead(extracted_on) OVER history AS valid_to
FROM openings
WINDOW history AS (PARTITION BY customer_id ORDER BY extracted_on NULLS FIRST)
