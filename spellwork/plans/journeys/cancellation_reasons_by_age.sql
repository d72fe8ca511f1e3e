SELECT dmotivo_anulacao AS reason, age, count(table_index) AS cancellations, count(DISTINCT ute_id) AS people
FROM cancellation
FULL JOIN (SELECT ute_id, arg_min(ute_idade, table_index) AS age FROM application GROUP BY ute_id) USING (ute_id)
GROUP BY ALL
