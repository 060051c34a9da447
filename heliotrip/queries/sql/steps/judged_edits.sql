SELECT *, trim(new_value, ' ') AS number,
       CASE WHEN target = 'sites_cleaned' THEN
                CASE WHEN field IN ('s_state', 'manufacturer', 'model', 'pv_installation_year_month') THEN true
                     WHEN field = 's_postcode' THEN new_value IS NULL
                         OR regexp_full_match(number, '[+-]?[0-9]+') AND try_cast(number AS INTEGER) IS NOT NULL
                     WHEN field IN ('ac', 'dc') THEN new_value IS NULL
                         OR regexp_full_match(number, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
                            AND isfinite(try_cast(number AS DOUBLE)) IS TRUE END
            WHEN field = 'con_type' THEN true
            WHEN field = 'polarity' THEN new_value IS NULL OR new_value IN ('1', '-1')
            WHEN field = 'manual_droop_compliance' THEN new_value IS NULL OR new_value IN
                ('Not set', 'Compliant', 'Non-compliant', 'Non-compliant Responding', 'Disconnect', 'Unsure')
            WHEN field = 'manual_reconnect_compliance' THEN new_value IS NULL OR new_value IN
                ('Not set', 'Compliant', 'Too Fast', 'Too Slow', 'Unsure')
       END AS fits
FROM analyst_edits
