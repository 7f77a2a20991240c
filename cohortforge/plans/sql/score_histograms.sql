WITH cells AS (
    FROM {{temporal_split}} UNPIVOT (x FOR name IN (admission_nihss, nihss_24h, nihss_7d, aspects)) SELECT name, x
), scales (variable, k, lo, hi) AS (
    SELECT unnest(['admission_nihss', 'nihss_24h', 'nihss_7d']), 22, 0::DOUBLE, 44::DOUBLE
    UNION ALL
    SELECT name, 11, min(x) - if(min(x) = max(x), 0.5, 0), max(x) + if(min(x) = max(x), 0.5, 0)
    FROM cells WHERE name = 'aspects' GROUP BY name
)
SELECT variable, bin_no, lo + bin_no * (hi - lo) / k AS bin_low, lo + (bin_no + 1) * (hi - lo) / k AS bin_high,
       count(x) AS n_records
FROM (SELECT *, unnest(range(k))::INT AS bin_no FROM scales)
LEFT JOIN cells ON name = variable AND bin_no = if(x = hi, k - 1, floor(k * (x - lo) / (hi - lo)))
GROUP BY ALL
