-- The GET requests for pages, without static assets.
SELECT seq, ip, user_id, epoch_s, http_method, url
FROM access_events
WHERE upper(http_method) = 'GET' AND epoch_s IS NOT NULL
    AND NOT regexp_matches(url, '\.(css|js|png|ico)$')
