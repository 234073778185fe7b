-- Holds while all weights are below ten million; from there up they are written with an exponent.
SELECT 'level_0_vertices' AS folder,
       concat('(', id, ',{Type of Community:', community, ',TotalDegreeOfCommunity:', total,
              ',inDegreeOfCommunity:', self_weight, ',degreeOfNode:', k - self_weight, '})') AS line
FROM friend_state
UNION ALL
SELECT 'level_0_edges', concat('Edge(', id, ',', other, ',', sum(weight), ')')
FROM friend_ends
WHERE id < other
GROUP BY id, other
