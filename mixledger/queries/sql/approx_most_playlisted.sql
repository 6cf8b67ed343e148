WITH
-- include: latest_runs
,
-- include: entries latest
, occurrences (kind, entity_id) AS (
    SELECT 'track', item.track.id FROM items UNION ALL SELECT 'artist', credit.id FROM credits
)
SELECT kind, entity_id, count(*) AS estimated_occurrences,
       (sum(count(*)) OVER (PARTITION BY kind))::BIGINT AS total_occurrences
FROM occurrences WHERE entity_id IS NOT NULL GROUP BY kind, entity_id
QUALIFY estimated_occurrences * 1000 >= total_occurrences
