WITH observations AS ({{charted_values}}),
ranges AS (
    SELECT series, min(x) - if(min(x) = max(x), 0.5, 0) AS low, max(x) + if(min(x) = max(x), 0.5, 0) AS high
    FROM observations
    GROUP BY series
),
bins AS (
    SELECT *, low + (bin - 1) * (high - low) / 50 AS lower_edge, low + bin * (high - low) / 50 AS upper_edge,
           1e-13 * (high - low) AS slack
    FROM (SELECT *, unnest(range(1, 51))::INTEGER AS bin FROM ranges)
)
SELECT bins.series AS measure, bin, lower_edge, upper_edge, count(x) AS value_count
FROM bins
LEFT JOIN observations
    ON observations.series = bins.series AND x + slack >= lower_edge AND (x + slack < upper_edge OR bin = 50)
GROUP BY ALL
