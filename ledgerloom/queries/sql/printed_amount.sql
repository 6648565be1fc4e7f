-- An expression: the amount in the text `printed`, or 0.
coalesce(try_cast('0' || regexp_replace(printed, '[^0-9.]', '', 'g') AS DECIMAL(18, 2)), 0)
