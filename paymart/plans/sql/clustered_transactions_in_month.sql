SELECT * FROM ($fact_transactions) WHERE date_key // 100 = 202407
