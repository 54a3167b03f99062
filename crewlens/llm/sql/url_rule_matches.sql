-- Each URL's host and path, and the longest rule that fits them.
WITH rules(domain, prefix) AS (
    VALUES ('net', '/'), ('example.net', '/en/'), ('example.com', '/de/'), ('org', '/fr/')
), located AS (
    SELECT page_id,
           split_part(split_part(
               CASE WHEN contains(url, '://') THEN url[strpos(url, '://') + 3:] ELSE '' END,
               '#', 1), '?', 1) AS place
    FROM pages
), parted AS (
    SELECT page_id,
           translate(split_part(place, '/', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           place[length(split_part(place, '/', 1)) + 1:] AS path
    FROM located
)
SELECT page_id, host, path,
       (SELECT arg_max(domain || prefix, length(domain || prefix))
        FROM rules
        WHERE ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)) AS rule
FROM parted
