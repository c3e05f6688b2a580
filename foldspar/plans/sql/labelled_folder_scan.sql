SELECT
    path,
    parts[1] AS split,
    parts[2] AS class_name,
    parts[3] AS file_name,
    (dense_rank() OVER (ORDER BY parts[2]) - 1)::INT AS class_id
FROM (SELECT path, string_split(path, '/') AS parts FROM scene_images)
WHERE len(parts) = 3 AND NOT list_contains(parts, '')
