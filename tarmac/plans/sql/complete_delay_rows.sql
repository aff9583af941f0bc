SELECT carrier, month, arr_delay FROM delay_causes
WHERE carrier IS NOT NULL AND month IS NOT NULL AND arr_delay IS NOT NULL AND NOT isnan(arr_delay)
