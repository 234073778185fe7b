SELECT least(e.src, e.dst) AS src, greatest(e.src, e.dst) AS dst, sum(weight) AS weight
FROM export_edges e
GROUP BY 1, 2
