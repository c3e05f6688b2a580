WITH labels AS (
    -- A spelling that is not plain lower case is told apart by the CRC-32 of its quoted form.
    SELECT work_type, work_type || if(work_type IN ('', 'total'), '.', '') AS name,
        regexp_replace(lower(name), '[^a-z0-9_]+', '_', 'g') AS slug,
        hex(encode('''' || name || '''')) AS bytes,
        [('0x' || substr(bytes, n // 8 * 2 + 1, 2))::BIGINT >> n % 8 FOR n IN range(4 * len(bytes))]
            AS bits,
        list_reduce([4294967295] || bits, lambda c, b: xor(c >> 1, xor(c, b) % 2 * 3988292384))
            AS crc,
        if(slug = name, slug, printf('%s_%08x', slug[:40], xor(crc, 4294967295))) AS category
    FROM (SELECT DISTINCT work_type FROM fix_info WHERE work_type IS NOT NULL)
)
SELECT fix_info.*, category FROM fix_info LEFT JOIN labels USING (work_type)
