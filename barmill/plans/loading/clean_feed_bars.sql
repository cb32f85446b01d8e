SELECT * EXCLUDE (ingest_seq) FROM {{latest_feed_versions}}
