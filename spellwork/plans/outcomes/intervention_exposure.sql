-- uses: registrant_attributes, event_log_build
SELECT attribute, attribute_value, count(*) AS spells, count(supported) AS exposed, exposed / spells AS exposure_rate
FROM registrant_attributes
LEFT JOIN (
    SELECT DISTINCT application_id, true AS supported FROM event_log_build WHERE movement_type = 'intervention'
) USING (application_id)
GROUP BY attribute, attribute_value
