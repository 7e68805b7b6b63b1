WITH observations AS (SELECT {'tier_number': tier_number, 'tier': tier} AS series, ratio AS x FROM ({{tiered_ratios}}))
SELECT series.tier_number, series.tier, * EXCLUDE (series) FROM ({{densities}})
