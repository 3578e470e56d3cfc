SELECT path, size_bytes FROM landing_listing
WHERE NOT is_dir AND starts_with(path, 'data/raw/')
  AND length(path) > length('data/raw/') AND position('/' IN substr(path, length('data/raw/') + 1)) = 0
  AND ends_with(lower(path), '.parquet')
