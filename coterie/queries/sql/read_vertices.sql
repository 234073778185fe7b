SELECT integers[6] AS numeric_id, integers[1] AS views, try_cast(integers[2] AS INTEGER) AS mature,
       integers[3] AS life_time, texts[4] AS created_at, texts[5] AS updated_at,
       try_cast(integers[7] AS INTEGER) AS dead_account, texts[8] AS language,
       try_cast(integers[9] AS INTEGER) AS affiliate,
       list_count([views, mature, life_time, dead_account, affiliate]) = 5 AS complete
FROM account_fields
WHERE NOT starts_with(line, 'views') AND integers[6] IS NOT NULL
