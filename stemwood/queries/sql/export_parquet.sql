SELECT unnest(['snappy', 'zstd']) AS codec, * FROM {{clean_records}}
