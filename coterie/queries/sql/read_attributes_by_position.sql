SELECT line_number AS id, texts[8] AS language
FROM account_fields
WHERE line_number >= 0 AND len(texts) >= 8
