WITH shares AS (
    SELECT
        *,
        request_count / nullif(sum(request_count) OVER (PARTITION BY url_host), 0) AS by_requests,
        user_count / nullif(sum(user_count) OVER (PARTITION BY url_host), 0) AS by_users
    FROM {{host_group_counts}} WHERE age_group BETWEEN 1 AND 6
)
SELECT
    url_host,
    ifnull(max(request_count) FILTER (age_group = 1), 0) AS age_1_count,
    ifnull(max(request_count) FILTER (age_group = 2), 0) AS age_2_count,
    ifnull(max(request_count) FILTER (age_group = 3), 0) AS age_3_count,
    ifnull(max(request_count) FILTER (age_group = 4), 0) AS age_4_count,
    ifnull(max(request_count) FILTER (age_group = 5), 0) AS age_5_count,
    ifnull(max(request_count) FILTER (age_group = 6), 0) AS age_6_count,
    ifnull(max(user_count) FILTER (age_group = 1), 0) AS age_user_1_count,
    ifnull(max(user_count) FILTER (age_group = 2), 0) AS age_user_2_count,
    ifnull(max(user_count) FILTER (age_group = 3), 0) AS age_user_3_count,
    ifnull(max(user_count) FILTER (age_group = 4), 0) AS age_user_4_count,
    ifnull(max(user_count) FILTER (age_group = 5), 0) AS age_user_5_count,
    ifnull(max(user_count) FILTER (age_group = 6), 0) AS age_user_6_count,
    ifnull(max(by_requests) FILTER (age_group = 1), 0) AS age_prs_1,
    ifnull(max(by_requests) FILTER (age_group = 2), 0) AS age_prs_2,
    ifnull(max(by_requests) FILTER (age_group = 3), 0) AS age_prs_3,
    ifnull(max(by_requests) FILTER (age_group = 4), 0) AS age_prs_4,
    ifnull(max(by_requests) FILTER (age_group = 5), 0) AS age_prs_5,
    ifnull(max(by_requests) FILTER (age_group = 6), 0) AS age_prs_6,
    ifnull(max(by_users) FILTER (age_group = 1), 0) AS age_user_prs_1,
    ifnull(max(by_users) FILTER (age_group = 2), 0) AS age_user_prs_2,
    ifnull(max(by_users) FILTER (age_group = 3), 0) AS age_user_prs_3,
    ifnull(max(by_users) FILTER (age_group = 4), 0) AS age_user_prs_4,
    ifnull(max(by_users) FILTER (age_group = 5), 0) AS age_user_prs_5,
    ifnull(max(by_users) FILTER (age_group = 6), 0) AS age_user_prs_6,
    (age_prs_1 + age_user_prs_1) / 2 AS age_avg_prs_1,
    (age_prs_2 + age_user_prs_2) / 2 AS age_avg_prs_2,
    (age_prs_3 + age_user_prs_3) / 2 AS age_avg_prs_3,
    (age_prs_4 + age_user_prs_4) / 2 AS age_avg_prs_4,
    (age_prs_5 + age_user_prs_5) / 2 AS age_avg_prs_5,
    (age_prs_6 + age_user_prs_6) / 2 AS age_avg_prs_6
FROM (SELECT DISTINCT url_host FROM host_counts WHERE url_host IS NOT NULL)
LEFT JOIN shares USING (url_host)
GROUP BY url_host
