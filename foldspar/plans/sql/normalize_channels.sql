SELECT
    path, height, width,
    [((x / 255 - 0.485) / 0.229)::FLOAT FOR x IN pixels[1]] AS red,
    [((x / 255 - 0.456) / 0.224)::FLOAT FOR x IN pixels[2]] AS green,
    [((x / 255 - 0.406) / 0.225)::FLOAT FOR x IN pixels[3]] AS blue
FROM scene_images
WHERE len(pixels) = 3 AND list_count(pixels) = 3
