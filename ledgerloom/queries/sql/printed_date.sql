-- An expression: the date in the text `printed`, or null.
list_transform([trim(regexp_replace(printed, '[\s\v\x{85}\p{Z}]+', ' ', 'g'))], lambda tidy: CASE
    WHEN regexp_full_match(tidy, '\d\d?(/\d\d?/|-\d\d?-|-[A-Za-z]{3}-| [A-Za-z]{3} )\d{4}') AND tidy NOT LIKE '%0000'
        THEN try_strptime(tidy, ['%d/%m/%Y', '%d-%m-%Y', '%d-%b-%Y', '%d %b %Y'])
    WHEN regexp_full_match(tidy, '\d\d?(/\d\d?/|-\d\d?-|-[A-Za-z]{3}-| [A-Za-z]{3} )\d{2}')
        THEN try_strptime(tidy, ['%d/%m/%y', '%d-%m-%y', '%d-%b-%y', '%d %b %y'])
END)[1]::DATE
