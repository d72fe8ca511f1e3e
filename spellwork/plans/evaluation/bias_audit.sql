-- uses: ranked_spells
SELECT model_id, train_test_id, k_value, attribute, attribute_value, count(*) AS spells,
    avg((list_rank <= k_value AND ltu)::INT) AS tp_share, avg((list_rank <= k_value AND NOT ltu)::INT) AS fp_share,
    avg((list_rank > k_value AND ltu)::INT) AS fn_share, avg((list_rank > k_value AND NOT ltu)::INT) AS tn_share
FROM (
    SELECT s.*, unnest(['months_in_system', 'sexo']) AS attribute,
        unnest([months_in_system::VARCHAR, sexo]) AS attribute_value
    FROM (SELECT *, unnest([100, 2000]) AS k_value FROM ranked_spells) s
    JOIN application ON table_index = application_id
)
GROUP BY ALL
