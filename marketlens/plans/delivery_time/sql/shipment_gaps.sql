WITH flags AS (
    SELECT row_number() OVER () AS shipment, COLUMNS(* EXCLUDE (distance_km)) IS NULL FROM ({{shipments}})
),
gaps AS (
    SELECT column_name, count(*) OVER (PARTITION BY shipment) = 1 AS alone
    FROM (UNPIVOT flags ON COLUMNS(* EXCLUDE (shipment)) INTO NAME column_name VALUE missing)
    WHERE missing
)
SELECT column_name, count(*) AS null_count, count(*) FILTER (alone) AS only_gap FROM gaps GROUP BY column_name
