-- uses: active_resident_profile
SELECT b.sexo, bin_start, count(id) AS residents,
    count(id) / 5 / nullif(sum(count(id)) OVER (PARTITION BY b.sexo), 0) AS density
FROM (SELECT range::INT AS bin_start, unnest(['feminino', 'masculino']) AS sexo FROM range(15, 70, 5)) b
LEFT JOIN active_resident_profile r
    ON r.sexo = b.sexo AND idade BETWEEN bin_start AND if(bin_start = 65, 70, bin_start + 4)
GROUP BY b.sexo, bin_start
