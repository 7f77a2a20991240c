SELECT raw_text, grade, nullif(list_position(['0', '1', '2a', '2b', '2c', '3'], grade), 0) AS grade_rank, n_rows
FROM {{all_spellings}} LEFT JOIN {{graded_spellings}} ON cleaned_text = spelling
WHERE variable = 'tici'
