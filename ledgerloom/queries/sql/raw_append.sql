SELECT * REPLACE (unnest([_loaded_at, _loaded_at + INTERVAL 24 HOURS]) AS _loaded_at) FROM {{landing_rows}}
