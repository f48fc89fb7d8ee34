SELECT model, count(*)::INT AS checks, (count(*) FILTER (failures = 0))::INT AS passed,
       (count(*) FILTER (failures > 0 AND severity = 'warn'))::INT AS warned,
       (count(*) FILTER (failures > 0 AND severity = 'error'))::INT AS failed,
       sum(failures)::BIGINT AS failures, max(failed) OVER () = 0 AS run_ok
FROM check_results GROUP BY model
