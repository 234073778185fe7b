SELECT low AS src, high AS dst, sum(weight) AS weight,
       sum(if(is_forward, e.weight, 0)) AS forward_weight, count(*) AS merged_rows
FROM (
    SELECT least(src, dst) AS low, greatest(src, dst) AS high, src <= dst AS is_forward, weight
    FROM chat_edges
) e
GROUP BY low, high
