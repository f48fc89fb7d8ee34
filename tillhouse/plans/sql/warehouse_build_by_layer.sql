WITH findings AS (SELECT * FROM check_results WHERE failures > 0)
SELECT model, layer, CASE WHEN skipped THEN 'skipped' WHEN errors > 0 THEN 'failed' ELSE 'passed' END AS status,
       if(skipped, NULL, row_count) AS row_count,
       if(skipped, NULL, errors)::INT AS failed_checks, if(skipped, NULL, warnings)::INT AS warned_checks
FROM (SELECT *, EXISTS (FROM findings f WHERE f.model NOT LIKE 'silver%' AND f.model IN m.upstream) AS skipped,
             (SELECT count(*) FROM findings f WHERE f.model = m.model AND severity = 'error') AS errors,
             (SELECT count(*) FROM findings f WHERE f.model = m.model AND severity = 'warn') AS warnings
      FROM model_outcomes m)
