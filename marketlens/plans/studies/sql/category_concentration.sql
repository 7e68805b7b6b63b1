SELECT category, gmv_top, gmv_all,
       100 * gmv_top / nullif(gmv_all, 0) AS share_in_top_10,
       100 * gmv_top / nullif(sum(gmv_top) OVER (), 0) AS concentration_index,
       100 * gmv_all / nullif(sum(gmv_all) OVER (), 0) AS overall_share,
       share_in_top_10 / nullif(overall_share, 0) AS concentration_ratio,
       concentration_index / nullif(overall_share, 0) AS lift
FROM ({{top_order_categories}})
