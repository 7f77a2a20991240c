SELECT entry_id, centre_id, {{REGISTRY_FIELDS}} FROM {{cleaned_entries}}
