SELECT
    url_host,
    age_group,
    coalesce(sum(request_count), 0)::BIGINT AS request_count,
    len(list_distinct(flatten(list(coalesce(users, []))))) AS user_count
FROM host_counts
WHERE url_host IS NOT NULL AND age_group IS NOT NULL
GROUP BY url_host, age_group
