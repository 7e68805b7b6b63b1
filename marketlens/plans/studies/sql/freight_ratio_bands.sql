WITH bands(band_number, band, low, high) AS (
    VALUES (1, '<5%', 0, 0.05), (2, '5-10%', 0.05, 0.10), (3, '10-15%', 0.10, 0.15), (4, '15-20%', 0.15, 0.20),
           (5, '20-30%', 0.20, 0.30), (6, '30-50%', 0.30, 0.50), (7, '50-100%', 0.50, 1), (8, '>100%', 1, NULL)
)
SELECT band_number, band, count(ratio) AS item_count,
       count(ratio) / nullif(sum(count(ratio)) OVER (), 0) AS proportion
FROM bands
LEFT JOIN ({{rated_items}})
    ON freight_value * sign(price) > low * abs(price)
    AND (high IS NULL OR freight_value * sign(price) <= high * abs(price))
GROUP BY band_number, band
