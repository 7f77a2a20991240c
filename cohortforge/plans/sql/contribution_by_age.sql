SELECT *, (row_number() OVER (
    PARTITION BY model_id, age_cut, age_group ORDER BY round(mean_abs_contribution, 12) DESC, feature
))::INT AS rank_no
FROM (
    SELECT model_id, age_cut, if(age < age_cut, '<', '≥') || age_cut AS age_group, feature,
           count(*) AS n_patients, avg(abs(contribution)) AS mean_abs_contribution
    FROM {{explanation_entries}}
    JOIN (SELECT record_id, age, unnest([50, 75, 80, 85]) AS age_cut FROM {{temporal_split}}) USING (record_id)
    WHERE dataset = 'test' AND age IS NOT NULL
    GROUP BY ALL HAVING count(contribution) > 0
)
