SELECT * FROM {{enriched_rides}}
