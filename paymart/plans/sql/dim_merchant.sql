SELECT merchant_id, merchant_name, merchant_category, merchant_city, merchant_state, merchant_country, risk_tier,
       onboarding_date, is_active
FROM merchants
