-- Browser family of every distinct user agent by the ordered rule table.
SELECT user_agent,
       CASE WHEN user_agent IS NULL THEN NULL
            WHEN contains(user_agent, 'Googlebot') THEN 'Googlebot'
            WHEN contains(user_agent, 'Edg/') THEN 'Edge'
            WHEN contains(user_agent, 'OPR/') THEN 'Opera'
            WHEN contains(user_agent, 'Firefox/') THEN 'Firefox'
            WHEN contains(user_agent, 'Chrome/') AND contains(user_agent, 'Mobile') THEN 'Chrome Mobile'
            WHEN contains(user_agent, 'Chrome/') THEN 'Chrome'
            WHEN contains(user_agent, 'Safari/') AND contains(user_agent, 'Mobile') THEN 'Mobile Safari'
            WHEN contains(user_agent, 'Safari/') THEN 'Safari'
            ELSE 'Other' END AS browser_family
FROM (SELECT DISTINCT user_agent FROM landed_events)
