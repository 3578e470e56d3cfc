SELECT path, size_bytes FROM landing_listing
WHERE NOT is_dir AND starts_with(path, 's3a://lake-bucket/')
  AND length(path) > length('s3a://lake-bucket/') AND size_bytes > 0
