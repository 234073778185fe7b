SELECT community, count(*) AS size,
       (sum(views) FILTER (views >= 0))::BIGINT AS total_views,
       max(views) FILTER (views >= 0) AS max_views,
       median(views) FILTER (views >= 0) AS median_views,
       avg(life_time) FILTER (life_time >= 0) AS mean_life_time,
       min(created_at) AS first_created, max(updated_at) AS last_updated
FROM team_accounts
GROUP BY community
