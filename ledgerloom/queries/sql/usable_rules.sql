SELECT DISTINCT priority, category, lower(keyword) AS keyword, coalesce(requires_credit, false) AS requires_credit
FROM category_rules
WHERE keyword != '' AND category != ''
