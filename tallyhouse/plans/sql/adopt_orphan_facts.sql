SELECT DISTINCT key_column, key_value FROM {{check_foreign_keys}}
