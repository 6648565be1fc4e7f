WITH flagged AS (
    SELECT *, (debit::DECIMAL(38, 2) * 100)::HUGEINT AS paise, (sum(debit) OVER whole * 100)::HUGEINT AS total,
        count(nullif(debit, 0)) OVER whole AS n
    FROM {{statement_ledger}}
    WINDOW whole AS (PARTITION BY statement_id)
    QUALIFY is_anomaly
), printed AS (
    -- Each pair is divided exactly, with halves going to the even number.
    SELECT *, [
        (2 * pair[1] + pair[2] - 1 + (pair[1] // pair[2]) % 2) // (2 * pair[2])
        FOR pair IN [[paise, 100], [10 * paise * n, total], [total, 100 * n]]
    ]::BIGINT[] AS figures
    FROM flagged
)
SELECT statement_id, row_number() OVER (PARTITION BY statement_id ORDER BY debit DESC, position)::INT AS rank, seq,
    txn_date, merchant, narration, debit, category,
    format(
        '{} — Rs. {:,} on {}. This is {}.{}x your average spend of Rs. {:,}. Category: {}.',
        merchant, figures[1], strftime(txn_date, '%d %b %Y'), figures[2] // 10, figures[2] % 10, figures[3], category
    ) AS reason
FROM printed
