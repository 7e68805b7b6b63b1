-- The kernel density of each series in a table observations(series, x), from every value at every point.
WITH spreads AS (
    SELECT series, stddev_samp(x) * pow(count(*), -0.2) AS bandwidth, min(x) AS low, max(x) AS high
    FROM observations
    GROUP BY series
    HAVING min(x) < max(x)
),
grid AS (
    SELECT *, low - 2 * bandwidth + (grid_point - 1) * (high - low + 4 * bandwidth) / 99 AS position
    FROM (SELECT *, unnest(range(1, 101))::INTEGER AS grid_point FROM spreads)
),
curves AS (
    SELECT series, grid_point, bandwidth, position,
           avg(exp(-pow((position - x) / bandwidth, 2) / 2)) / (bandwidth * sqrt(2 * pi())) AS height
    FROM grid JOIN observations USING (series)
    GROUP BY series, grid_point, bandwidth, position
)
SELECT series, grid_point, bandwidth, position AS x, if(height < 1e-12, 0, height) AS density FROM curves
