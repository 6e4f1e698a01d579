SELECT * REPLACE ((deployed - 32) * 5 / 9 AS deployed, (corrected - 32) * 5 / 9 AS corrected)
FROM (${heat_index_in_fahrenheit})
