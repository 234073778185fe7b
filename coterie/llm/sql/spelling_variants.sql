WITH RECURSIVE words AS (
    SELECT word, count(*) AS n
    FROM (SELECT unnest(regexp_extract_all(
              translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
              '[a-zÀ-ÿ]+')) AS word
          FROM documents)
    WHERE length(word) >= 6 GROUP BY word HAVING count(*) >= 5
), shortened AS (
    SELECT word, place, left(word, place - 1) || substring(word, place + 1) AS rest
    FROM (SELECT word, unnest(range(1, length(word) + 1)) AS place FROM words)
), near AS (
    SELECT a.word, b.word AS other
    FROM shortened a JOIN shortened b USING (place, rest) WHERE a.word <> b.word
    UNION SELECT word, rest FROM shortened WHERE rest IN (SELECT word FROM words)
    UNION SELECT rest, word FROM shortened WHERE rest IN (SELECT word FROM words)
), best AS (
    SELECT near.word, count(*) AS n_near, max(n) AS best_n,
           first(other ORDER BY n DESC, other) AS best_word
    FROM near JOIN words ON words.word = other GROUP BY near.word
), forms AS (
    SELECT word, IF(best_n >= 5 * n, best_word, NULL) AS form, n, coalesce(n_near, 0) AS n_near,
           IF(best_n >= 5 * n, best_n, NULL) AS form_n
    FROM words LEFT JOIN best USING (word)
), roots AS (
    SELECT word, word AS root FROM forms WHERE form IS NULL
    UNION ALL SELECT forms.word, root FROM forms JOIN roots ON forms.form = roots.word
)
SELECT word, form, root, n, n_near, form_n FROM forms JOIN roots USING (word)
