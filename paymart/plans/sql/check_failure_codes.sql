SELECT attempt_id, 'code_on_success' AS rule, attempt_status, failure_code
FROM payment_attempts WHERE attempt_status = 'SUCCESS' AND failure_code IS NOT NULL
UNION
SELECT attempt_id, 'code_missing', attempt_status, failure_code
FROM payment_attempts WHERE attempt_status IN ('FAILED', 'TIMEOUT') AND failure_code IS NULL
