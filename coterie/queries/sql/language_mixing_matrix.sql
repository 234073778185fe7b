SELECT least(a.language, b.language) AS language_a, greatest(a.language, b.language) AS language_b,
       count(*) AS pairs, count(*) FILTER (s.community = t.community) AS inner_pairs
FROM friend_pairs
JOIN latest a ON a.id = src AND a.language <> ''
JOIN latest b ON b.id = dst AND b.language <> ''
LEFT JOIN teams s ON s.id = src
LEFT JOIN teams t ON t.id = dst
GROUP BY ALL
