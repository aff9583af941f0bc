SELECT CASE WHEN year IS NULL THEN 'null_year'
            WHEN month IS NULL OR month < 1 OR month > 12 THEN 'bad_month'
            WHEN carrier IS NULL OR trim(carrier) = '' THEN 'no_carrier'
            WHEN airport IS NULL OR trim(airport) = '' THEN 'no_airport'
            ELSE 'negative_value' END AS reason, *
FROM delay_causes
WHERE year IS NULL OR month IS NULL OR month < 1 OR month > 12
   OR carrier IS NULL OR trim(carrier) = '' OR airport IS NULL OR trim(airport) = ''
   OR coalesce(arr_flights < 0 OR arr_del15 < 0 OR carrier_ct < 0 OR weather_ct < 0 OR nas_ct < 0 OR security_ct < 0 OR late_aircraft_ct < 0 OR arr_cancelled < 0 OR arr_diverted < 0 OR arr_delay < 0 OR carrier_delay < 0 OR weather_delay < 0 OR nas_delay < 0 OR security_delay < 0 OR late_aircraft_delay < 0, false)
