WITH category_rules AS (SELECT * FROM revised_rules) SELECT * FROM {{fct_transactions}}
