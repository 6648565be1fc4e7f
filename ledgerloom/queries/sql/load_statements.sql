WITH parsed_transactions AS {{uploaded_transactions}} SELECT * FROM {{landing_rows}}
