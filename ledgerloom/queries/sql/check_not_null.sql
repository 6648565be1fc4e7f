SELECT table_name, column_name, row_key, count(*) AS failures FROM {{tested_values}} WHERE value IS NULL GROUP BY ALL
