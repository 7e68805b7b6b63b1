WITH ranked AS (
    SELECT row_number() OVER (ORDER BY gmv_top DESC, category)::INTEGER AS place, category, gmv_top
    FROM ({{top_order_categories}})
),
slices AS (
    SELECT * FROM ranked WHERE place <= 5
    UNION ALL
    SELECT 6, 'Other Categories', coalesce(sum(gmv_top), 0)::DECIMAL(20, 2) FROM ranked WHERE place > 5
)
SELECT *, 100 * gmv_top / nullif(sum(gmv_top) OVER (), 0) AS share_pct FROM slices
