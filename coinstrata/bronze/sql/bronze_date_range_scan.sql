-- The Bronze rows of the default range of days.
SELECT * FROM ${bronze_external_table} WHERE dt BETWEEN DATE '2025-03-07' AND DATE '2025-03-14'
