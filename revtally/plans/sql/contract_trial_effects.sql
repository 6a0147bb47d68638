-- Each drawn contract's churn against that of the month-to-month arm.
WITH arms AS (
    SELECT lower(trim(assigned_contract, ' ')) AS contract, count(*) AS enrolments,
        count(churned) AS followed_up, avg(churned::INT) AS churn_rate
    FROM contract_trial
    GROUP BY 1
)
SELECT arm.*, control.churn_rate - arm.churn_rate AS churn_saved,
    sqrt(control.churn_rate * (1 - control.churn_rate) / control.followed_up
        + arm.churn_rate * (1 - arm.churn_rate) / arm.followed_up) AS standard_error
FROM arms AS arm
LEFT JOIN arms AS control ON control.contract = 'month-to-month' AND arm.contract <> control.contract
