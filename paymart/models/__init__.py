"""Statistical models of payment success, fraud refunds and bank reliability."""
