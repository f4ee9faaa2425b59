WITH typed AS (
    SELECT kind, unit_id, sel,
           if(regexp_full_match(fields[3], '[0-9]{5}'), fields[3], NULL) AS postcode,
           registered_on, commissioned_on, kw::DOUBLE AS gross_kw,
           round(net.number, 3)::DOUBLE AS net_kw, round(inverter.number, 3)::DOUBLE AS inverter_kw,
           [trim(field, ' ') <> '' FOR field IN fields] AS stated
    FROM units
    LEFT JOIN readings AS net ON net.text = fields[8]
    LEFT JOIN readings AS inverter ON inverter.text = fields[9]
)
SELECT * EXCLUDE (stated),
       list_filter([if(stated[3] AND postcode IS NULL, 'postcode', NULL),
                    if(stated[5] AND registered_on IS NULL, 'registered_on', NULL),
                    if(stated[6] AND commissioned_on IS NULL, 'commissioned_on', NULL),
                    if(stated[7] AND gross_kw IS NULL, 'gross_kw', NULL),
                    if(stated[8] AND net_kw IS NULL, 'net_kw', NULL),
                    if(stated[9] AND inverter_kw IS NULL, 'inverter_kw', NULL)],
                   lambda name: name IS NOT NULL) AS unreadable
FROM typed
