SELECT * FROM ($transaction_attempts)
