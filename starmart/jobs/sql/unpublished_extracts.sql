WITH landed AS (
  SELECT path, lower(regexp_extract(path, '[^/]*$')) AS name FROM landing_listing
  WHERE NOT is_dir AND starts_with(path, 'data/raw/')
    AND position('/' IN substr(path, length('data/raw/') + 1)) = 0
    AND regexp_matches(lower(regexp_extract(path, '[^/]*$')), '^yellow_tripdata_\d{4}-\d{2}\.parquet$')
),
lake AS (
  SELECT lower(regexp_extract(path, '[^/]*$')) AS name FROM landing_listing
  WHERE NOT is_dir AND starts_with(path, 's3a://lake-bucket/') AND size_bytes > 0
)
SELECT path, regexp_extract(name, '(\d{4}-\d{2})', 1) AS month FROM landed
WHERE name NOT IN (SELECT name FROM lake)
