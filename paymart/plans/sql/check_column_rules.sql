WITH findings(table_name, row_key, finding) AS (
    SELECT 'merchants', merchant_id, unnest([
        if(merchant_id IS NULL, 'merchant_id required', NULL),
        if(length(merchant_id) > 20, 'merchant_id too_long', NULL),
        if(merchant_name IS NULL, 'merchant_name required', NULL),
        if(length(merchant_name) > 100, 'merchant_name too_long', NULL),
        if(merchant_category IS NULL, 'merchant_category required', NULL),
        if(length(merchant_category) > 50, 'merchant_category too_long', NULL),
        if(length(merchant_city) > 50, 'merchant_city too_long', NULL),
        if(length(merchant_state) > 50, 'merchant_state too_long', NULL),
        if(merchant_country IS NULL, 'merchant_country required', NULL),
        if(length(merchant_country) > 50, 'merchant_country too_long', NULL),
        if(onboarding_date IS NULL, 'onboarding_date required', NULL),
        if(risk_tier IS NULL, 'risk_tier required', NULL),
        if(length(risk_tier) > 10, 'risk_tier too_long', NULL),
        if(risk_tier NOT IN
           ('LOW', 'MEDIUM', 'HIGH'),
           'risk_tier not_allowed', NULL),
        if(is_active IS NULL, 'is_active required', NULL),
        if(created_at IS NULL, 'created_at required', NULL),
        if(updated_at IS NULL, 'updated_at required', NULL)
    ]) FROM merchants
    UNION ALL
    SELECT 'customers', customer_id, unnest([
        if(customer_id IS NULL, 'customer_id required', NULL),
        if(length(customer_id) > 20, 'customer_id too_long', NULL),
        if(length(customer_city) > 50, 'customer_city too_long', NULL),
        if(length(customer_state) > 50, 'customer_state too_long', NULL),
        if(customer_country IS NULL, 'customer_country required', NULL),
        if(length(customer_country) > 50, 'customer_country too_long', NULL),
        if(customer_segment IS NULL, 'customer_segment required', NULL),
        if(length(customer_segment) > 20, 'customer_segment too_long', NULL),
        if(customer_segment NOT IN
           ('NEW', 'RETURNING', 'PREMIUM', 'FREQUENT'),
           'customer_segment not_allowed', NULL),
        if(created_at IS NULL, 'created_at required', NULL),
        if(updated_at IS NULL, 'updated_at required', NULL)
    ]) FROM customers
    UNION ALL
    SELECT 'payment_methods', payment_method_id, unnest([
        if(payment_method_id IS NULL, 'payment_method_id required', NULL),
        if(length(payment_method_id) > 20, 'payment_method_id too_long', NULL),
        if(method_name IS NULL, 'method_name required', NULL),
        if(length(method_name) > 30, 'method_name too_long', NULL),
        if(method_name NOT IN
           ('UPI', 'CREDIT_CARD', 'DEBIT_CARD', 'NET_BANKING', 'WALLET'),
           'method_name not_allowed', NULL),
        if(method_group IS NULL, 'method_group required', NULL),
        if(length(method_group) > 20, 'method_group too_long', NULL),
        if(method_group NOT IN
           ('UPI', 'CARD', 'BANK_BASED', 'WALLET'),
           'method_group not_allowed', NULL),
        if(is_active IS NULL, 'is_active required', NULL)
    ]) FROM payment_methods
    UNION ALL
    SELECT 'banks', bank_id, unnest([
        if(bank_id IS NULL, 'bank_id required', NULL),
        if(length(bank_id) > 20, 'bank_id too_long', NULL),
        if(bank_name IS NULL, 'bank_name required', NULL),
        if(length(bank_name) > 100, 'bank_name too_long', NULL),
        if(bank_type IS NULL, 'bank_type required', NULL),
        if(length(bank_type) > 20, 'bank_type too_long', NULL),
        if(bank_type NOT IN
           ('PUBLIC', 'PRIVATE', 'SMALL_FINANCE', 'FOREIGN'),
           'bank_type not_allowed', NULL),
        if(country IS NULL, 'country required', NULL),
        if(length(country) > 50, 'country too_long', NULL),
        if(is_active IS NULL, 'is_active required', NULL)
    ]) FROM banks
    UNION ALL
    SELECT 'failure_codes', failure_code, unnest([
        if(failure_code IS NULL, 'failure_code required', NULL),
        if(length(failure_code) > 50, 'failure_code too_long', NULL),
        if(failure_category IS NULL, 'failure_category required', NULL),
        if(length(failure_category) > 20, 'failure_category too_long', NULL),
        if(failure_category NOT IN
           ('CUSTOMER_SIDE', 'BANK_SIDE', 'MERCHANT_SIDE', 'GATEWAY_SIDE', 'NETWORK_SIDE', 'UNKNOWN'),
           'failure_category not_allowed', NULL),
        if(failure_description IS NULL, 'failure_description required', NULL),
        if(is_retryable IS NULL, 'is_retryable required', NULL),
        if(created_at IS NULL, 'created_at required', NULL)
    ]) FROM failure_codes
    UNION ALL
    SELECT 'payment_intents', payment_intent_id, unnest([
        if(payment_intent_id IS NULL, 'payment_intent_id required', NULL),
        if(length(payment_intent_id) > 30, 'payment_intent_id too_long', NULL),
        if(merchant_id IS NULL, 'merchant_id required', NULL),
        if(length(merchant_id) > 20, 'merchant_id too_long', NULL),
        if(customer_id IS NULL, 'customer_id required', NULL),
        if(length(customer_id) > 20, 'customer_id too_long', NULL),
        if(requested_amount IS NULL, 'requested_amount required', NULL),
        if(requested_amount <= 0, 'requested_amount out_of_range', NULL),
        if(currency IS NULL, 'currency required', NULL),
        if(length(currency) > 5, 'currency too_long', NULL),
        if(intent_status IS NULL, 'intent_status required', NULL),
        if(length(intent_status) > 20, 'intent_status too_long', NULL),
        if(intent_status NOT IN
           ('CREATED', 'PROCESSING', 'SUCCEEDED', 'FAILED', 'CANCELLED', 'EXPIRED'),
           'intent_status not_allowed', NULL),
        if(created_at IS NULL, 'created_at required', NULL),
        if(updated_at IS NULL, 'updated_at required', NULL)
    ]) FROM payment_intents
    UNION ALL
    SELECT 'payment_transactions', transaction_id, unnest([
        if(transaction_id IS NULL, 'transaction_id required', NULL),
        if(length(transaction_id) > 30, 'transaction_id too_long', NULL),
        if(payment_intent_id IS NULL, 'payment_intent_id required', NULL),
        if(length(payment_intent_id) > 30, 'payment_intent_id too_long', NULL),
        if(merchant_id IS NULL, 'merchant_id required', NULL),
        if(length(merchant_id) > 20, 'merchant_id too_long', NULL),
        if(customer_id IS NULL, 'customer_id required', NULL),
        if(length(customer_id) > 20, 'customer_id too_long', NULL),
        if(payment_method_id IS NULL, 'payment_method_id required', NULL),
        if(length(payment_method_id) > 20, 'payment_method_id too_long', NULL),
        if(length(bank_id) > 20, 'bank_id too_long', NULL),
        if(amount IS NULL, 'amount required', NULL),
        if(amount <= 0, 'amount out_of_range', NULL),
        if(currency IS NULL, 'currency required', NULL),
        if(length(currency) > 5, 'currency too_long', NULL),
        if(transaction_status IS NULL, 'transaction_status required', NULL),
        if(length(transaction_status) > 20, 'transaction_status too_long', NULL),
        if(transaction_status NOT IN
           ('INITIATED', 'SUCCESS', 'FAILED', 'PENDING', 'CANCELLED'),
           'transaction_status not_allowed', NULL),
        if(transaction_timestamp IS NULL, 'transaction_timestamp required', NULL),
        if(created_at IS NULL, 'created_at required', NULL),
        if(updated_at IS NULL, 'updated_at required', NULL)
    ]) FROM payment_transactions
    UNION ALL
    SELECT 'payment_attempts', attempt_id, unnest([
        if(attempt_id IS NULL, 'attempt_id required', NULL),
        if(length(attempt_id) > 30, 'attempt_id too_long', NULL),
        if(transaction_id IS NULL, 'transaction_id required', NULL),
        if(length(transaction_id) > 30, 'transaction_id too_long', NULL),
        if(gateway_provider IS NULL, 'gateway_provider required', NULL),
        if(length(gateway_provider) > 50, 'gateway_provider too_long', NULL),
        if(attempt_status IS NULL, 'attempt_status required', NULL),
        if(length(attempt_status) > 20, 'attempt_status too_long', NULL),
        if(attempt_status NOT IN
           ('SUCCESS', 'FAILED', 'TIMEOUT', 'PENDING'),
           'attempt_status not_allowed', NULL),
        if(length(failure_code) > 50, 'failure_code too_long', NULL),
        if(latency_ms < 0, 'latency_ms out_of_range', NULL),
        if(attempted_at IS NULL, 'attempted_at required', NULL),
        if(created_at IS NULL, 'created_at required', NULL)
    ]) FROM payment_attempts
    UNION ALL
    SELECT 'refunds', refund_id, unnest([
        if(refund_id IS NULL, 'refund_id required', NULL),
        if(length(refund_id) > 30, 'refund_id too_long', NULL),
        if(transaction_id IS NULL, 'transaction_id required', NULL),
        if(length(transaction_id) > 30, 'transaction_id too_long', NULL),
        if(merchant_id IS NULL, 'merchant_id required', NULL),
        if(length(merchant_id) > 20, 'merchant_id too_long', NULL),
        if(refund_amount IS NULL, 'refund_amount required', NULL),
        if(refund_amount <= 0, 'refund_amount out_of_range', NULL),
        if(currency IS NULL, 'currency required', NULL),
        if(length(currency) > 5, 'currency too_long', NULL),
        if(refund_status IS NULL, 'refund_status required', NULL),
        if(length(refund_status) > 20, 'refund_status too_long', NULL),
        if(refund_status NOT IN
           ('INITIATED', 'PROCESSED', 'FAILED', 'PENDING'),
           'refund_status not_allowed', NULL),
        if(refund_reason IS NULL, 'refund_reason required', NULL),
        if(length(refund_reason) > 50, 'refund_reason too_long', NULL),
        if(refund_reason NOT IN
           ('CUSTOMER_REQUEST', 'ORDER_CANCELLED', 'DUPLICATE_PAYMENT', 'FRAUD', 'OTHER'),
           'refund_reason not_allowed', NULL),
        if(refund_timestamp IS NULL, 'refund_timestamp required', NULL),
        if(created_at IS NULL, 'created_at required', NULL),
        if(updated_at IS NULL, 'updated_at required', NULL)
    ]) FROM refunds
    UNION ALL
    SELECT 'settlements', settlement_id, unnest([
        if(settlement_id IS NULL, 'settlement_id required', NULL),
        if(length(settlement_id) > 30, 'settlement_id too_long', NULL),
        if(merchant_id IS NULL, 'merchant_id required', NULL),
        if(length(merchant_id) > 20, 'merchant_id too_long', NULL),
        if(settlement_period_start IS NULL, 'settlement_period_start required', NULL),
        if(settlement_period_end IS NULL, 'settlement_period_end required', NULL),
        if(gross_payment_amount IS NULL, 'gross_payment_amount required', NULL),
        if(refund_deductions IS NULL, 'refund_deductions required', NULL),
        if(chargeback_deductions IS NULL, 'chargeback_deductions required', NULL),
        if(platform_fee IS NULL, 'platform_fee required', NULL),
        if(tax_amount IS NULL, 'tax_amount required', NULL),
        if(net_settlement_amount IS NULL, 'net_settlement_amount required', NULL),
        if(settlement_status IS NULL, 'settlement_status required', NULL),
        if(length(settlement_status) > 20, 'settlement_status too_long', NULL),
        if(settlement_status NOT IN
           ('PENDING', 'SETTLED', 'FAILED'),
           'settlement_status not_allowed', NULL),
        if(created_at IS NULL, 'created_at required', NULL),
        if(updated_at IS NULL, 'updated_at required', NULL)
    ]) FROM settlements
)
SELECT DISTINCT table_name, row_key, split_part(finding, ' ', 1) AS column_name, split_part(finding, ' ', 2) AS rule
FROM findings WHERE finding IS NOT NULL
