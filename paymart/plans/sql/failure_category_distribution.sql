WITH failures AS (
    SELECT failure_category, count(DISTINCT attempt_id) AS failure_count
    FROM payment_attempts JOIN failure_codes USING (failure_code)
    WHERE attempt_status IN ('FAILED', 'TIMEOUT') GROUP BY ALL
)
SELECT * EXCLUDE (n), ((20000 * failure_count + n) // nullif(2 * n, 0)) / 100 AS pct_of_total
FROM (SELECT *, sum(failure_count) OVER () AS n FROM failures)
ORDER BY failure_count DESC, failure_category
