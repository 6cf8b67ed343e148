WITH
-- include: model_keys
SELECT model, key_value, if(key_value IS NULL, 'not_null', 'unique') AS check_name,
       count(*) AS occurrences
FROM model_keys GROUP BY model, key_value HAVING key_value IS NULL OR count(*) > 1
