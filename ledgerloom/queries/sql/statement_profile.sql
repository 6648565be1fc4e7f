WITH totals AS (
    SELECT statement_id, arg_min(bank_name, position) AS bank_name, min(txn_date) AS period_start,
        max(txn_date) AS period_end, count(*) AS transactions, sum(debit) AS total_debit, sum(credit) AS total_credit,
        list(struct_pack(txn_date, narration, debit, merchant) ORDER BY position) FILTER (is_anomaly) AS flagged
    FROM {{statement_ledger}}
    GROUP BY ALL
), months AS (
    SELECT statement_id,
        list({'month': month_label, 'income': income, 'expense': expense, 'net': net} ORDER BY month) AS monthly
    FROM {{monthly_summary}}
    GROUP BY ALL
), kinds AS (
    SELECT statement_id, list(struct_pack(category, spend, txn_count) ORDER BY rank) AS categories
    FROM {{category_summary}}
    GROUP BY ALL
), payees AS (
    SELECT statement_id, list(struct_pack(merchant, total_spend) ORDER BY rank) AS paid
    FROM {{top_merchants}} GROUP BY ALL
)
SELECT totals.* EXCLUDE (flagged), monthly, categories, coalesce(paid, []) AS top_merchants,
    coalesce(flagged, []) AS anomalies
FROM totals JOIN months USING (statement_id) JOIN kinds USING (statement_id) LEFT JOIN payees USING (statement_id)
