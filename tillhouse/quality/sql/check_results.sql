-- The failures of all 58 checks.
FROM quality_silver_checks UNION ALL FROM quality_core_checks UNION ALL FROM quality_mart_checks
