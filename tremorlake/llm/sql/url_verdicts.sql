WITH urls AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
), sites (verdict, site, start) AS (
    VALUES ('allow', 'com', '/'), ('block', 'example.com', '/en/'),
           ('allow', 'www.example.com', '/en/'), ('block', 'net', '/es/'), ('block', 'net', '/fr/')
)
SELECT page_id, host, path, site || start AS rule,
       coalesce(verdict, if(regexp_matches(host, 'casino|-bets\.|-pills\.')
                            OR regexp_matches(path, '\.(exe|zip)$'), 'block', 'allow')) AS verdict
FROM urls
LEFT JOIN sites ON ends_with('.' || host, '.' || site) AND starts_with(path, start)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
