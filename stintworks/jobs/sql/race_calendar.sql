SELECT DISTINCT year, event_name AS race
FROM event_schedule
WHERE year IN (2023, 2024, 2025) AND is_testing IS NOT TRUE
