WITH observations AS ({{charted_values}})
SELECT * RENAME (series AS measure) FROM ({{densities}})
