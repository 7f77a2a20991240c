-- An expression: the number of the first exclusion rule that a row breaks, or null.
CASE WHEN onset_to_ivt_min > onset_to_puncture_min THEN 1
     WHEN onset_to_puncture_min > onset_to_recan_min THEN 2
     WHEN aspects > 10 THEN 3
     WHEN nihss_24h > 42 THEN 4
     WHEN nihss_7d > 42 THEN 5 END
