SELECT * FROM ($fact_attempts) WHERE attempt_status IN ('FAILED', 'TIMEOUT')
