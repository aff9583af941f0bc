SELECT count(*) AS total_rows FROM delay_causes
