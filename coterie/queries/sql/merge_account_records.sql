SELECT numeric_id, * EXCLUDE (numeric_id), count(*) OVER account AS records,
       count(DISTINCT language) OVER account > 1 AS language_conflict
FROM accounts
WINDOW account AS (PARTITION BY numeric_id)
QUALIFY row_number() OVER (account ORDER BY updated_at DESC NULLS LAST, record_id DESC) = 1
