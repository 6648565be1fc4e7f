WITH escaped AS (
    SELECT *, [
        regexp_replace(value, '[_*\[\]()~`>#+\-=|{}.!]', '\\\0', 'g')
        FOR value IN [
            period_start::VARCHAR, period_end::VARCHAR, total_spend::VARCHAR, total_income::VARCHAR,
            net_cash_flow::VARCHAR, transactions::VARCHAR, anomalies::VARCHAR, top_category
        ]
    ] AS shown
    FROM {{statement_headlines}}
)
SELECT * EXCLUDE (shown), concat_ws(
    chr(10),
    format('*Your statement from {} to {}*', shown[1], shown[2]),
    format('You spent ₹{} and received ₹{}, a net flow of ₹{}', shown[3], shown[4], shown[5]),
    format('Of {} transactions, {} stood out as unusually large', shown[6], shown[7]),
    format('The most money moved in {}', shown[8])
) AS message
FROM escaped
