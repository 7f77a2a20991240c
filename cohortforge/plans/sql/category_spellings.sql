SELECT * FROM {{all_spellings}} WHERE variable != 'tici'
