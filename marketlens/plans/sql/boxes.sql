-- The box plot of each series in a table observations(series, x).
WITH quartiles AS (
    SELECT series, quantile_cont(x, 0.25) AS q1, median(x) AS median, quantile_cont(x, 0.75) AS q3,
           1.5 * (q3 - q1) + 1e-13 * (abs(q1) + abs(q3)) AS reach
    FROM observations
    GROUP BY series
),
judged AS (SELECT *, x BETWEEN q1 - reach AND q3 + reach AS inside FROM observations JOIN quartiles USING (series))
SELECT series, count(*) AS item_count, q1, median, q3,
       min(x) FILTER (inside) AS whisker_low, max(x) FILTER (inside) AS whisker_high,
       count(*) FILTER (NOT inside) AS outliers
FROM judged
GROUP BY series, q1, median, q3
