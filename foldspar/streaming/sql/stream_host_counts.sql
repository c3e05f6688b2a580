SELECT * FROM {{host_group_counts}}
