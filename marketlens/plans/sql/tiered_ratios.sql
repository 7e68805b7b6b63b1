WITH priced AS (SELECT * FROM ({{sold_items}}) WHERE price IS NOT NULL),
edges AS (SELECT round(unnest(quantile_cont((price * 100)::BIGINT, [0.2, 0.4, 0.6, 0.8])), 3) AS cents FROM priced),
tiers AS (
    SELECT price, (1 + (SELECT count(*) FROM edges WHERE cents < price * 100))::INTEGER AS tier_number
    FROM (SELECT DISTINCT price FROM priced)
)
SELECT tier_number, ['Very Low', 'Low', 'Medium', 'High', 'Very High'][tier_number] AS tier, ratio
FROM priced JOIN tiers USING (price)
WHERE ratio IS NOT NULL
