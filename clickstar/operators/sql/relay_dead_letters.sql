-- External-topic records with a NULL or non-UTF-8 value.
SELECT DISTINCT "partition", "offset",
       CASE WHEN value IS NULL THEN 'null_value' ELSE 'invalid_utf8' END AS reason
FROM source_records
WHERE value IS NULL OR try(decode(value)) IS NULL
