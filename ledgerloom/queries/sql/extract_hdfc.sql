SELECT * EXCLUDE (bank_name) FROM {{word_transactions}} WHERE bank_name IN ('HDFC', 'UNKNOWN')
