-- The surrogate key of the columns <1>.
md5(array_to_string([coalesce(part, '_dbt_utils_surrogate_key_null_') FOR part IN [<1>]], '-'))
