SELECT community, texts[8] AS language, count(*) AS members,
       (sum(count(*)) OVER (PARTITION BY community))::BIGINT AS size,
       members * 100 // size AS percent
FROM top_labels
JOIN account_fields ON line_number = id
WHERE line_number >= 0 AND len(texts) >= 8
GROUP BY community, texts[8]
