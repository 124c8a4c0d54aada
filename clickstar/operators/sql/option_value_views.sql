-- Selections per (option_label, value_label) and the rows selecting them, repeats included.
WITH rows_ AS (SELECT row_number() OVER () AS rid, option FROM landed_events),
     opts AS (SELECT rid, unnest(option) AS o FROM rows_ WHERE option IS NOT NULL)
SELECT o.option_label, o.value_label, count(*) AS selections, count(DISTINCT rid) AS events
FROM opts WHERE o IS NOT NULL
GROUP BY ALL
