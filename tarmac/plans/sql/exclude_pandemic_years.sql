SELECT * FROM delay_causes WHERE year NOT IN (2020, 2021, 2022)
