-- Operating system and device type of every distinct stored device row.
SELECT device_id, raw_device_id, resolution, user_agent,
       CASE WHEN user_agent IS NULL THEN NULL
            WHEN contains(user_agent, 'Windows NT') THEN 'Windows'
            WHEN contains(user_agent, 'Android') THEN 'Android'
            WHEN contains(user_agent, 'iPhone') OR contains(user_agent, 'iPad') THEN 'iOS'
            WHEN contains(user_agent, 'Mac OS X') THEN 'macOS'
            WHEN contains(user_agent, 'Linux') THEN 'Linux'
            ELSE 'Other' END AS os,
       CAST(NULL AS VARCHAR) AS device_model,
       CASE WHEN user_agent IS NULL THEN NULL
            WHEN contains(lower(user_agent), 'bot') THEN 'bot'
            WHEN contains(user_agent, 'iPad') OR contains(user_agent, 'tablet') THEN 'tablet'
            WHEN contains(user_agent, 'Mobile') OR contains(user_agent, 'iPhone') OR contains(user_agent, 'Android') THEN 'mobile'
            WHEN regexp_matches(resolution, '^[0-9]+x[0-9]+$')
                 AND TRY_CAST(split_part(resolution, 'x', 1) AS BIGINT) < 800 THEN 'mobile'
            ELSE 'desktop' END AS device_type
FROM (SELECT DISTINCT device_id, raw_device_id, resolution, user_agent FROM warehouse_devices)
