"""SQL (DuckDB dialect) stating what some jobs return, used by the tests.

Each statement runs over the input tables registered as views under their own names.
"""

GOLDEN_OUTBOX_COMPARE = """
WITH c AS (
  SELECT value,
         count(*) FILTER (WHERE folder = 'outbox') AS actual_count,
         count(*) FILTER (WHERE folder = 'expect') AS expected_count
  FROM golden_lines WHERE folder IN ('outbox', 'expect') GROUP BY value)
SELECT value, CAST(actual_count AS BIGINT) AS actual_count, CAST(expected_count AS BIGINT) AS expected_count,
       CASE WHEN actual_count > expected_count THEN 'actual' ELSE 'expected' END AS side
FROM c WHERE actual_count <> expected_count
"""

STATION_DAILY_STATS = """
SELECT "stationId" AS station_id, CAST(timezone('UTC', "timestamp") AS DATE) AS day,
       CAST(count(*) AS BIGINT) AS readings, min(temp) AS temp_min, max(temp) AS temp_max,
       avg(temp) AS temp_avg, avg(pressure) AS pressure_avg
FROM sensor_readings GROUP BY 1, 2
"""

SQL_STAGE_SUM_PRODUCT = """
SELECT "stationId" AS station_id, "timestamp", pressure, temp, pressure + temp AS v3, pressure * temp AS v4
FROM sensor_readings
"""

TRIP_COMMIT_LIST = """
WITH w AS (SELECT DISTINCT write_no, partitionpath, uuid FROM trip_writes)
SELECT CAST(write_no AS INTEGER) AS "commit", CAST(count(*) AS BIGINT) AS "rows"
FROM w GROUP BY write_no ORDER BY write_no LIMIT 50
"""

TRIP_UPSERT_SNAPSHOT = """
WITH per_commit AS (
  SELECT *, row_number() OVER (PARTITION BY write_no, partitionpath, uuid
                               ORDER BY ts DESC NULLS LAST, fare DESC NULLS LAST,
                                        rider DESC NULLS LAST, driver DESC NULLS LAST) AS rn
  FROM trip_writes),
latest AS (
  SELECT *, row_number() OVER (PARTITION BY partitionpath, uuid ORDER BY write_no DESC) AS rk
  FROM per_commit WHERE rn = 1)
SELECT CAST(write_no AS INTEGER) AS "commit", uuid AS record_key, partitionpath AS partition_path, ts,
       rider, driver, fare, begin_lon, begin_lat, end_lon, end_lat
FROM latest WHERE rk = 1
"""

ORACLE_SQL = {
    "golden_outbox_compare": GOLDEN_OUTBOX_COMPARE,
    "sql_stage_sum_product": SQL_STAGE_SUM_PRODUCT,
    "trip_commit_list": TRIP_COMMIT_LIST,
    "trip_upsert_snapshot": TRIP_UPSERT_SNAPSHOT,
}
