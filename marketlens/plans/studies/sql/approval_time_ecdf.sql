SELECT wait_seconds, wait_seconds / 3600 AS hours, count(*) AS order_count,
       (sum(count(*)) OVER (ORDER BY wait_seconds))::BIGINT AS cumulative_count,
       cumulative_count / sum(count(*)) OVER () AS share
FROM (SELECT floor(seconds)::BIGINT AS wait_seconds FROM ({{approval_waits}}))
GROUP BY wait_seconds
