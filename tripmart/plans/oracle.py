"""Expected-result SQL (DuckDB dialect) for the queries whose output is fully determined.

Each constant states what one query returns, over the delivered tables
registered as views under their own names (``trip_records``,
``trip_redeliveries``, ``late_trips``, ``landing_files``).  The test-suite runs them in DuckDB
and compares with the Spark results.  Queries with open columns (trip keys,
load or computation times) have no entry.

Exactness notes for DuckDB: a double is cast through DECIMAL(24,10) before
rounding so that 1.005 rounds to 1.01 as its decimal form says; ratios that
must round half away from zero use integer division, because DuckDB's decimal
division returns a double.
"""

from __future__ import annotations

RAW_DOUBLES = [
    "passenger_count", "trip_distance", "RatecodeID", "fare_amount", "extra", "mta_tax", "tip_amount",
    "tolls_amount", "improvement_surcharge", "total_amount", "congestion_surcharge", "airport_fee",
]


def _raw_select(table: str, keep: tuple[str, ...] = ()) -> str:
    def d(c: str, alias: str | None = None) -> str:
        # NaN is tested through its text form: DuckDB may prune isnan() filters by column statistics.
        return f"CASE WHEN lower(CAST({c} AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE CAST({c} AS DOUBLE) END AS {alias or c}"

    return f"""SELECT
    CAST(VendorID AS SMALLINT) AS vendor_id, tpep_pickup_datetime, tpep_dropoff_datetime,
    {d('passenger_count')}, {d('trip_distance')}, {d('RatecodeID', 'rate_code_id')},
    store_and_fwd_flag, CAST(PULocationID AS INTEGER) AS pu_location_id,
    CAST(DOLocationID AS INTEGER) AS do_location_id, CAST(payment_type AS DOUBLE) AS payment_type,
    {d('fare_amount')}, {d('extra')}, {d('mta_tax')}, {d('tip_amount')}, {d('tolls_amount')},
    {d('improvement_surcharge')}, {d('total_amount')}, {d('congestion_surcharge')}, {d('airport_fee')},
    source_file{"".join(", " + k for k in keep)}
  FROM {table}"""


# Raw rows with the eight rule outcomes (NULL counted as failure) and elapsed microseconds.
def _with_outcomes(table: str, keep: tuple[str, ...] = ()) -> str:
    return f"""raw AS ({_raw_select(table, keep)}),
outcomes AS (
  SELECT *,
    COALESCE(tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL, false) AS r1,
    COALESCE(tpep_dropoff_datetime > tpep_pickup_datetime, false) AS r2,
    COALESCE(tpep_pickup_datetime >= TIMESTAMP '2022-01-01 00:00:00'
             AND tpep_pickup_datetime < TIMESTAMP '2023-01-01 00:00:00', false) AS r3,
    COALESCE(trip_distance > 0, false) AS r4,
    COALESCE(trip_distance <= 1000, false) AS r5,
    COALESCE(epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime) BETWEEN 60000000 AND 86400000000, false) AS r6,
    COALESCE(total_amount >= 0, false) AS r7,
    COALESCE(epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime) > 0
             AND TRY_CAST(trip_distance AS DECIMAL(24,12)) * 36000000
                 <= epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime), false) AS r8
  FROM raw
)"""


def _money(c: str) -> str:
    return f"CAST(CAST({c} AS DECIMAL(24,10)) AS DECIMAL(10,2)) AS {c}"


def _trusted(table: str = "trip_records") -> str:
    micros = "(epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime))"
    return f"""{_with_outcomes(table)},
trusted AS (
  SELECT
    vendor_id, tpep_pickup_datetime AS start_ts, tpep_dropoff_datetime AS end_ts,
    CAST(tpep_pickup_datetime AS DATE) AS start_date, CAST(tpep_dropoff_datetime AS DATE) AS end_date,
    CAST(ROUND(passenger_count) AS SMALLINT) AS passenger_count,
    CAST(CAST(trip_distance AS DECIMAL(24,10)) AS DECIMAL(10,2)) AS distance_miles,
    CAST(ROUND(CAST(trip_distance AS DECIMAL(24,10)) * 1.609344, 2) AS DECIMAL(10,2)) AS distance_km,
    CAST(CAST(({micros} * 200 + 60000000) // 120000000 AS DECIMAL(18,0)) * 0.01 AS DECIMAL(10,2)) AS duration_minutes,
    CAST(ROUND(rate_code_id) AS SMALLINT) AS rate_code_id, store_and_fwd_flag,
    pu_location_id AS pickup_location_id, do_location_id AS dropoff_location_id,
    CAST(ROUND(payment_type) AS SMALLINT) AS payment_type,
    {_money('fare_amount')}, {_money('extra')}, {_money('mta_tax')}, {_money('tip_amount')},
    {_money('tolls_amount')}, {_money('improvement_surcharge')}, {_money('total_amount')},
    {_money('congestion_surcharge')}, {_money('airport_fee')}, source_file
  FROM outcomes WHERE r1 AND r2 AND r3 AND r4 AND r5 AND r6 AND r7 AND r8
)"""


def _first_rule() -> str:
    return """CASE WHEN NOT r1 THEN 1 WHEN NOT r2 THEN 2 WHEN NOT r3 THEN 3 WHEN NOT r4 THEN 4
       WHEN NOT r5 THEN 5 WHEN NOT r6 THEN 6 WHEN NOT r7 THEN 7 WHEN NOT r8 THEN 8 END"""


def _round_ratio(num: str, den: str, places: int, width: int) -> str:
    """Exact num/den rounded half away from zero (num >= 0, den > 0) as DECIMAL(width, places)."""
    scale = 10**places
    return (
        f"CAST(CAST((CAST({num} AS HUGEINT) * {2 * scale} + CAST({den} AS HUGEINT)) // (2 * CAST({den} AS HUGEINT))"
        f" AS DECIMAL(38,0)) * CAST({1 / scale:.{places}f} AS DECIMAL({places + 1},{places})) AS DECIMAL({width},{places}))"
    )


def _stddev(prefix: str) -> str:
    n = "CAST(COUNT(*) AS HUGEINT)"
    s = f"SUM(CAST({prefix} * 100 AS HUGEINT))"
    ss = f"SUM(CAST({prefix} * 100 AS HUGEINT) * CAST({prefix} * 100 AS HUGEINT))"
    return (
        f"CASE WHEN COUNT(*) >= 2 THEN CAST(ROUND(sqrt(CAST({n} * {ss} - {s} * {s} AS DOUBLE)"
        f" / CAST({n} * ({n} - 1) * 10000 AS DOUBLE)), 4) AS DECIMAL(14,4)) END"
    )


def _quartile(col: str, p: float) -> str:
    return f"CAST(ROUND(quantile_cont(CAST({col} AS DOUBLE), {p}), 4) AS DECIMAL(14,4))"


def _mean(col: str, places: int = 4, width: int = 14) -> str:
    return _round_ratio(f"SUM(CAST({col} * 100 AS HUGEINT))", "COUNT(*) * 100", places, width)


# Trusted trips without their key (the key is open): every column of the trusted layer but trip_id.
TRUSTED_TRIPS_WITHOUT_KEY = f"WITH {_trusted()} SELECT * FROM trusted"

# Raw rows without their load time (open).
RAW_ROWS_WITHOUT_LOAD_TIME = _raw_select("trip_records")

# Question 1's stored answer without its computation time (open).
VOLUME_SUMMARY_WITHOUT_TIME = f"""WITH {_with_outcomes('trip_records')},
c AS (SELECT COUNT(*) AS raw_rows,
             COUNT(*) FILTER (WHERE r1 AND r2 AND r3 AND r4 AND r5 AND r6 AND r7 AND r8) AS trusted_rows
      FROM outcomes)
SELECT raw_rows, trusted_rows, raw_rows - trusted_rows AS discarded_rows,
       CASE WHEN raw_rows = 0 THEN NULL
            ELSE {_round_ratio('(raw_rows - trusted_rows) * 100', 'raw_rows', 4, 7)} END AS discarded_pct
FROM c"""

# Question 2 for 17 June 2022 without its computation time (open).
DAY_ACTIVITY_WITHOUT_TIME = f"""WITH {_trusted()}
SELECT DATE '2022-06-17' AS reference_date,
       COUNT(*) FILTER (WHERE start_date = DATE '2022-06-17') AS started,
       COUNT(*) FILTER (WHERE end_date = DATE '2022-06-17') AS ended,
       COUNT(*) FILTER (WHERE start_date = DATE '2022-06-17' AND end_date = DATE '2022-06-17') AS started_and_ended
FROM trusted"""

# Question 3's stored answer without the trip key (the key only breaks ties between identical trips).
LONGEST_TRIPS_WITHOUT_KEY = f"""WITH {_trusted()},
d AS (SELECT 'distance' AS criterion, start_date, start_ts, end_ts, distance_miles, distance_km, duration_minutes,
             total_amount FROM trusted
      ORDER BY distance_miles DESC, start_ts, end_ts, distance_km, total_amount LIMIT 1),
m AS (SELECT 'duration' AS criterion, start_date, start_ts, end_ts, distance_miles, distance_km, duration_minutes,
             total_amount FROM trusted
      ORDER BY duration_minutes DESC, start_ts, distance_miles, distance_km, total_amount LIMIT 1)
SELECT * FROM d UNION ALL SELECT * FROM m"""

# Trusted trips starting or ending on 17 June 2022, without their key.
TRIPS_TOUCHING_DAY_WITHOUT_KEY = f"""SELECT * FROM ({TRUSTED_TRIPS_WITHOUT_KEY})
WHERE start_date = DATE '2022-06-17' OR end_date = DATE '2022-06-17'"""

# The single longest trip by distance, and by duration, without the key.
LONGEST_BY_DISTANCE_WITHOUT_KEY = f"""SELECT * EXCLUDE (criterion) FROM ({LONGEST_TRIPS_WITHOUT_KEY})
WHERE criterion = 'distance'"""
LONGEST_BY_DURATION_WITHOUT_KEY = f"""SELECT * EXCLUDE (criterion) FROM ({LONGEST_TRIPS_WITHOUT_KEY})
WHERE criterion = 'duration'"""

# The ten longest trips by distance, ranked, without the key.
TOP10_LONGEST_BY_DISTANCE_WITHOUT_KEY = f"""WITH {_trusted()}
SELECT CAST(ROW_NUMBER() OVER (ORDER BY distance_miles DESC, start_ts, end_ts, distance_km, total_amount) AS INTEGER)
         AS rank,
       start_date, start_ts, end_ts, distance_miles, distance_km, duration_minutes, total_amount
FROM trusted
ORDER BY distance_miles DESC, start_ts, end_ts, distance_km, total_amount
LIMIT 10"""

# Question 1: trusted trips.
TOTAL_TRIPS = f"WITH {_trusted()} SELECT COUNT(*) AS trips FROM trusted"

# Rows per file in raw and trusted, with a total row (file NULL).
LOAD_AUDIT = f"""WITH {_with_outcomes('trip_records')},
per AS (SELECT source_file, COUNT(*) AS raw_rows,
               COUNT(*) FILTER (WHERE r1 AND r2 AND r3 AND r4 AND r5 AND r6 AND r7 AND r8) AS trusted_rows
        FROM outcomes GROUP BY source_file),
allrows AS (SELECT * FROM per UNION ALL
            SELECT NULL, COALESCE(SUM(raw_rows), 0), COALESCE(SUM(trusted_rows), 0) FROM per)
SELECT source_file, CAST(raw_rows AS BIGINT) AS raw_rows, CAST(trusted_rows AS BIGINT) AS trusted_rows,
       CAST(raw_rows - trusted_rows AS BIGINT) AS discarded_rows,
       CASE WHEN raw_rows = 0 THEN CAST(0 AS DECIMAL(5,2))
            ELSE {_round_ratio('(raw_rows - trusted_rows) * 100', 'raw_rows', 2, 5)} END AS discarded_pct
FROM allrows"""

FULL_REBUILD_AUDIT = f"SELECT * FROM ({LOAD_AUDIT}) WHERE source_file IS NOT NULL"

LOAD_RAW_COUNTS = "SELECT source_file, COUNT(*) AS rows FROM trip_records GROUP BY source_file"

LOAD_TRUSTED_COUNTS = f"""WITH {_with_outcomes('trip_records')}
SELECT source_file, COUNT(*) FILTER (WHERE r1 AND r2 AND r3 AND r4 AND r5 AND r6 AND r7 AND r8) AS rows
FROM outcomes GROUP BY source_file"""


def rule_split_sql(n: int) -> str:
    """Kept and dropped per source file by rule ``n`` alone."""
    return f"""WITH {_with_outcomes('trip_records')}
SELECT source_file, COUNT(*) FILTER (WHERE r{n}) AS kept, COUNT(*) FILTER (WHERE NOT r{n}) AS dropped
FROM outcomes GROUP BY source_file"""


# Kept and dropped rows per source file for each rule alone.
RULE_TIMESTAMPS_PRESENT = rule_split_sql(1)
RULE_END_AFTER_START = rule_split_sql(2)
RULE_START_IN_PERIOD = rule_split_sql(3)
RULE_POSITIVE_DISTANCE = rule_split_sql(4)
RULE_MAX_DISTANCE = rule_split_sql(5)
RULE_DURATION_BETWEEN = rule_split_sql(6)
RULE_NONNEGATIVE_TOTAL = rule_split_sql(7)
RULE_MAX_SPEED = rule_split_sql(8)

DISCARDS_BY_RULE = f"""WITH {_with_outcomes('trip_records')},
tagged AS (SELECT source_file, {_first_rule()} AS first_rule FROM outcomes)
SELECT source_file, CAST(first_rule AS INTEGER) AS first_rule, COUNT(*) AS discarded
FROM tagged WHERE first_rule IS NOT NULL GROUP BY source_file, first_rule"""

DISCARDED_ROWS = f"""WITH {_with_outcomes('trip_records')}
SELECT CAST({_first_rule()} AS INTEGER) AS first_rule,
  vendor_id, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, rate_code_id,
  store_and_fwd_flag, pu_location_id, do_location_id, payment_type, fare_amount, extra, mta_tax, tip_amount,
  tolls_amount, improvement_surcharge, total_amount, congestion_surcharge, airport_fee, source_file
FROM outcomes WHERE NOT (r1 AND r2 AND r3 AND r4 AND r5 AND r6 AND r7 AND r8)"""

DISTANCE_QUARTILES = f"""WITH {_trusted()}
SELECT 0.25::DOUBLE AS prob, {_quartile('distance_miles', 0.25)} AS miles FROM trusted
UNION ALL SELECT 0.5::DOUBLE, {_quartile('distance_miles', 0.5)} FROM trusted
UNION ALL SELECT 0.75::DOUBLE, {_quartile('distance_miles', 0.75)} FROM trusted"""

DISTANCE_KM_QUARTILES = f"""WITH {_trusted()}
SELECT {_quartile('distance_km', 0.25)} AS q1_km, {_quartile('distance_km', 0.5)} AS median_km,
       {_quartile('distance_km', 0.75)} AS q3_km FROM trusted"""

DAILY_SERIES = f"""WITH {_trusted()}
SELECT start_date AS date, COUNT(*) AS trips, {_mean('distance_miles')} AS mean_distance_miles,
  CAST(SUM(distance_miles) AS DECIMAL(20,2)) AS total_distance_miles,
  {_mean('duration_minutes', 2, 12)} AS mean_duration_minutes,
  CAST(SUM(total_amount) AS DECIMAL(20,2)) AS revenue
FROM trusted GROUP BY start_date"""

DAILY_SERIES_ORDERED = DAILY_SERIES + " ORDER BY date"

DISTANCE_STATS_WITHOUT_TIME = f"""WITH {_trusted()}
SELECT COUNT(*) AS trips, {_mean('distance_miles')} AS mean_miles, {_stddev('distance_miles')} AS stddev_miles,
  MIN(distance_miles) AS min_miles, {_quartile('distance_miles', 0.25)} AS q1_miles,
  {_quartile('distance_miles', 0.5)} AS median_miles, {_quartile('distance_miles', 0.75)} AS q3_miles,
  MAX(distance_miles) AS max_miles, {_mean('distance_km')} AS mean_km, {_stddev('distance_km')} AS stddev_km,
  MIN(distance_km) AS min_km, MAX(distance_km) AS max_km
FROM trusted"""

MONTHLY_DISTANCE_STATS = f"""WITH {_trusted()}
SELECT source_file, COUNT(*) AS trips, {_mean('distance_miles')} AS mean_miles,
  {_stddev('distance_miles')} AS stddev_miles, MIN(distance_miles) AS min_miles,
  {_quartile('distance_miles', 0.25)} AS q1_miles, {_quartile('distance_miles', 0.5)} AS median_miles,
  {_quartile('distance_miles', 0.75)} AS q3_miles, MAX(distance_miles) AS max_miles
FROM trusted GROUP BY source_file"""

ZONE_DISTANCE_STATS = f"""WITH {_trusted()}
SELECT pickup_location_id, COUNT(*) AS trips, {_mean('distance_miles')} AS mean_miles,
  {_quartile('distance_miles', 0.25)} AS q1_miles, {_quartile('distance_miles', 0.5)} AS median_miles,
  {_quartile('distance_miles', 0.75)} AS q3_miles
FROM trusted GROUP BY pickup_location_id"""

DAY_ACTIVITY_ALL_DAYS = f"""WITH {_trusted()},
days AS (SELECT start_date AS day FROM trusted UNION SELECT end_date FROM trusted)
SELECT day,
  (SELECT COUNT(*) FROM trusted t WHERE t.start_date = d.day) AS started,
  (SELECT COUNT(*) FROM trusted t WHERE t.end_date = d.day) AS ended,
  (SELECT COUNT(*) FROM trusted t WHERE t.start_date = d.day AND t.end_date = d.day) AS started_and_ended
FROM days d"""

DAYS_WITHOUT_TRIPS = f"""WITH {_trusted()}
SELECT CAST(d AS DATE) AS date FROM range(DATE '2022-01-01', DATE '2023-01-01', INTERVAL 1 DAY) t(d)
WHERE CAST(d AS DATE) NOT IN (SELECT start_date FROM trusted)"""

DERIVE_TRIP_MEASURES = f"""WITH raw AS ({_raw_select('trip_records')}),
m AS (SELECT *, epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime) AS us FROM raw
      WHERE tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL AND trip_distance IS NOT NULL)
SELECT source_file, tpep_pickup_datetime AS start_ts, tpep_dropoff_datetime AS end_ts, trip_distance,
  CAST(tpep_pickup_datetime AS DATE) AS start_date, CAST(tpep_dropoff_datetime AS DATE) AS end_date,
  CAST(CAST(trip_distance AS DECIMAL(24,10)) AS DECIMAL(10,2)) AS distance_miles,
  CAST(ROUND(CAST(trip_distance AS DECIMAL(24,10)) * 1.609344, 2) AS DECIMAL(10,2)) AS distance_km,
  CAST(CAST(sign(us) * ((abs(us) * 200 + 60000000) // 120000000) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(10,2)) AS duration_minutes
FROM m"""

RAW_NULL_PROFILE = f"""WITH raw AS ({_raw_select('trip_records')}),
per AS (SELECT source_file, COUNT(*) AS rows,
  {', '.join(f"COUNT(*) FILTER (WHERE {c} IS NULL) AS {c}" for c in [
      'vendor_id', 'tpep_pickup_datetime', 'tpep_dropoff_datetime', 'passenger_count', 'trip_distance',
      'rate_code_id', 'store_and_fwd_flag', 'pu_location_id', 'do_location_id', 'payment_type', 'fare_amount',
      'extra', 'mta_tax', 'tip_amount', 'tolls_amount', 'improvement_surcharge', 'total_amount',
      'congestion_surcharge', 'airport_fee'])}
  FROM raw GROUP BY source_file),
long AS (UNPIVOT per ON COLUMNS(* EXCLUDE (source_file, rows)) INTO NAME column_name VALUE nulls)
SELECT source_file, column_name, rows, nulls FROM long"""

REPEATED_RAW_ROWS = """SELECT *, COUNT(*) AS copies FROM trip_records GROUP BY ALL HAVING COUNT(*) > 1"""

MISFILED_TRIPS = """SELECT source_file, strftime(tpep_pickup_datetime, '%Y-%m') AS start_month, COUNT(*) AS rows
FROM trip_records
WHERE tpep_pickup_datetime IS NOT NULL
  AND regexp_extract(source_file, '(\\d{4})-(\\d{2})', 0) <> strftime(tpep_pickup_datetime, '%Y-%m')
GROUP BY ALL"""

SCAN_MONTHS = """SELECT * FROM trip_records WHERE source_file IN (
  SELECT printf('yellow_tripdata_2022-%02d.parquet', m) FROM range(1, 13) t(m))"""

SPEED_RULE_CANDIDATES = f"""WITH {_with_outcomes('trip_records')},
c AS (SELECT source_file, tpep_pickup_datetime AS start_ts, tpep_dropoff_datetime AS end_ts, trip_distance,
             total_amount,
             CAST(trip_distance AS DECIMAL(24,12)) * 3600000000 AS num,
             epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime) AS us
      FROM outcomes WHERE r1 AND r2 AND r3 AND r4 AND r5 AND r6 AND r7),
r AS (SELECT *, ROW_NUMBER() OVER (ORDER BY CAST(num AS DOUBLE) / us DESC, start_ts, end_ts, trip_distance,
                                    total_amount NULLS FIRST, source_file) AS rank FROM c)
SELECT CAST(rank AS INTEGER) AS rank, source_file, start_ts, end_ts, trip_distance, total_amount,
       CAST(ROUND(CAST(num AS DECIMAL(38,12)) / us, 2) AS DECIMAL(12,2)) AS mph
FROM r WHERE rank <= 20"""

REDELIVERY_IMPACT = f"""WITH b AS (
  WITH {_with_outcomes('trip_records')}
  SELECT source_file, COUNT(*) AS raw_rows,
         COUNT(*) FILTER (WHERE r1 AND r2 AND r3 AND r4 AND r5 AND r6 AND r7 AND r8) AS trusted_rows
  FROM outcomes GROUP BY source_file),
a AS (
  WITH {_with_outcomes('trip_redeliveries')}
  SELECT source_file, COUNT(*) AS raw_rows,
         COUNT(*) FILTER (WHERE r1 AND r2 AND r3 AND r4 AND r5 AND r6 AND r7 AND r8) AS trusted_rows
  FROM outcomes GROUP BY source_file)
SELECT a.source_file, COALESCE(b.raw_rows, 0) AS raw_before, COALESCE(b.trusted_rows, 0) AS trusted_before,
       a.raw_rows AS raw_after, a.trusted_rows AS trusted_after
FROM a LEFT JOIN b USING (source_file)"""

SNIFF_LANDING_FORMATS = """SELECT path,
  CASE WHEN starts_with(hex(content), '1F8B') THEN 'gzip'
       WHEN starts_with(hex(content), '50415231') THEN 'parquet'
       ELSE 'unknown' END AS format,
  CAST(octet_length(content) AS BIGINT) AS bytes
FROM landing_files"""

CHECK_CONSTRAINTS = """SELECT c AS constraint, CAST(0 AS BIGINT) AS violations FROM (VALUES
  ('not_null:trip_id'), ('not_null:start_ts'), ('not_null:end_ts'), ('not_null:start_date'),
  ('not_null:end_date'), ('not_null:distance_miles'), ('not_null:distance_km'),
  ('not_null:duration_minutes'), ('not_null:source_file'), ('unique:trip_id'), ('unique:date')) t(c)"""

MATERIALIZED_ROW_COUNTS = f"""WITH {_trusted()}
SELECT * FROM (VALUES ('volume_summary', 1), ('day_activity', 1), ('distance_stats', 1)) v(table_name, rows)
UNION ALL SELECT 'longest_trips', CASE WHEN COUNT(*) = 0 THEN 0 ELSE 2 END FROM trusted
UNION ALL SELECT 'daily_series', COUNT(DISTINCT start_date) FROM trusted"""

RELOADED_FILE_COUNTS = f"""WITH first AS (SELECT * FROM trip_records
                      WHERE source_file NOT IN (SELECT source_file FROM trip_redeliveries)),
merged AS (SELECT * FROM first UNION ALL SELECT * FROM trip_redeliveries),
{_with_outcomes('merged')}
SELECT source_file, source_file IN (SELECT source_file FROM trip_redeliveries) AS reloaded,
       COUNT(*) AS raw_rows,
       COUNT(*) FILTER (WHERE r1 AND r2 AND r3 AND r4 AND r5 AND r6 AND r7 AND r8) AS trusted_rows
FROM outcomes GROUP BY source_file"""


HOURLY_PROFILE = f"""WITH {_trusted()}
SELECT CAST(dayofweek(start_ts) + 1 AS INTEGER) AS weekday, CAST(hour(start_ts) AS INTEGER) AS hour,
  COUNT(*) AS trips, {_mean('distance_miles')} AS mean_miles,
  {_round_ratio('SUM(CAST(distance_miles * 100 AS HUGEINT)) * 60', 'SUM(CAST(duration_minutes * 100 AS HUGEINT))', 2, 12)} AS mean_mph,
  CAST(SUM(total_amount) AS DECIMAL(20,2)) AS revenue
FROM trusted GROUP BY ALL"""


ZONE_PAIR_VOLUME = f"""WITH {_trusted()}
SELECT pickup_location_id, dropoff_location_id, COUNT(*) AS trips, {_mean('distance_miles')} AS mean_miles,
  {_mean('duration_minutes', 2, 12)} AS mean_minutes, CAST(SUM(total_amount) AS DECIMAL(20,2)) AS revenue
FROM trusted GROUP BY ALL"""

PAYMENT_MIX = f"""WITH {_trusted()},
c AS (SELECT source_file, payment_type, COUNT(*) AS trips FROM trusted GROUP BY ALL),
t AS (SELECT source_file, SUM(trips) AS file_trips FROM c GROUP BY source_file)
SELECT source_file, payment_type, trips, {_round_ratio('trips * 100', 'file_trips', 2, 5)} AS share_pct
FROM c JOIN t USING (source_file)"""


# Airport-rate trips per pickup zone and month, and those with another fare than the flat one.
AIRPORT_FLAT_FARE_CHECK = f"""WITH every_trip AS (SELECT * FROM trip_records UNION ALL SELECT * FROM late_trips),
{_trusted('every_trip')}
SELECT pickup_location_id, strftime(start_date, '%Y-%m') AS start_month, COUNT(*) AS trips,
  COUNT(*) FILTER (WHERE fare_amount <> 52) AS other_fare
FROM trusted WHERE rate_code_id = 2 GROUP BY ALL"""

_TIPS_AND_FARES = "CAST(tips * 100 AS HUGEINT)", "CAST(fares * 100 AS HUGEINT)"
TIP_RATE_BY_PAYMENT = f"""WITH {_trusted()},
sums AS (SELECT payment_type, strftime(start_date, '%Y-%m') AS start_month, COUNT(*) AS trips,
           CAST(COALESCE(SUM(fare_amount), 0) AS DECIMAL(20,2)) AS fares,
           CAST(COALESCE(SUM(tip_amount), 0) AS DECIMAL(20,2)) AS tips
         FROM trusted GROUP BY ALL)
SELECT *, CASE WHEN fares <> 0 THEN CAST(sign(tips) * sign(fares) AS INTEGER)
  * {_round_ratio(f"abs({_TIPS_AND_FARES[0]}) * 100", f"abs({_TIPS_AND_FARES[1]})", 4, 24)} END AS tip_pct
FROM sums"""

REVENUE_RECONCILIATION = f"""WITH {_trusted()},
parts AS (SELECT source_file, total_amount, COALESCE(fare_amount, 0) + COALESCE(extra, 0) + COALESCE(mta_tax, 0)
            + COALESCE(tip_amount, 0) + COALESCE(tolls_amount, 0) + COALESCE(improvement_surcharge, 0)
            + COALESCE(congestion_surcharge, 0) + COALESCE(airport_fee, 0) AS itemised FROM trusted)
SELECT source_file, COUNT(*) AS trips, COUNT(*) FILTER (WHERE total_amount <> itemised) AS mismatched,
  CAST(SUM(total_amount) AS DECIMAL(20,2)) AS charged, CAST(SUM(itemised) AS DECIMAL(20,2)) AS itemised,
  CAST(SUM(total_amount) - SUM(itemised) AS DECIMAL(20,2)) AS difference
FROM parts GROUP BY source_file"""

# The daily series before and after the re-delivered files replace their first versions.
RESTATED_DAYS = f"""WITH before AS ({DAILY_SERIES}),
merged AS (SELECT * FROM trip_records WHERE source_file NOT IN (SELECT source_file FROM trip_redeliveries)
           UNION ALL SELECT * FROM trip_redeliveries),
after AS ({DAILY_SERIES.replace("trip_records", "merged")})
SELECT date, COALESCE(b.trips, 0) AS trips_before, COALESCE(a.trips, 0) AS trips_after,
  COALESCE(b.total_distance_miles, 0) AS miles_before, COALESCE(a.total_distance_miles, 0) AS miles_after,
  COALESCE(b.revenue, 0) AS revenue_before, COALESCE(a.revenue, 0) AS revenue_after
FROM before b FULL JOIN after a USING (date)
WHERE (b.trips, b.mean_distance_miles, b.total_distance_miles, b.mean_duration_minutes, b.revenue)
  IS DISTINCT FROM (a.trips, a.mean_distance_miles, a.total_distance_miles, a.mean_duration_minutes, a.revenue)"""


# Trusted columns by how their extremes are written as text.
_TEXT_FORMATS = {
    "timestamp": ["start_ts", "end_ts"],
    "date": ["start_date", "end_date"],
    "plain": [
        "vendor_id", "passenger_count", "distance_miles", "distance_km", "duration_minutes", "rate_code_id",
        "store_and_fwd_flag", "pickup_location_id", "dropoff_location_id", "payment_type", "fare_amount", "extra",
        "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge", "total_amount", "congestion_surcharge",
        "airport_fee", "source_file",
    ],
}


def _as_text(expr: str, kind: str) -> str:
    if kind == "timestamp":
        return f"strftime({expr}, '%Y-%m-%d %H:%M:%S')"
    if kind == "date":
        return f"strftime({expr}, '%Y-%m-%d')"
    return f"CAST({expr} AS VARCHAR)"


def _column_stats_sql() -> str:
    kinds = {c: k for k, cols in _TEXT_FORMATS.items() for c in cols}
    order = [
        "vendor_id", "start_ts", "end_ts", "start_date", "end_date", "passenger_count", "distance_miles",
        "distance_km", "duration_minutes", "rate_code_id", "store_and_fwd_flag", "pickup_location_id",
        "dropoff_location_id", "payment_type", "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
        "improvement_surcharge", "total_amount", "congestion_surcharge", "airport_fee", "source_file",
    ]
    branches = [
        f"SELECT '{c}' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE {c} IS NULL) AS nulls, "
        f"COUNT(DISTINCT {c}) AS distinct_values, {_as_text(f'MIN({c})', kinds[c])} AS min_value, "
        f"{_as_text(f'MAX({c})', kinds[c])} AS max_value FROM trusted"
        for c in order
    ]
    return f"WITH {_trusted()}\n" + "\nUNION ALL ".join(branches)


# Per trusted column (trip key aside): rows, NULLs, exact distinct values, extremes as text.
TRUSTED_COLUMN_STATS = _column_stats_sql()


# Extra copies of identical rows per file, among raw rows and among trusted trips.
DUPLICATE_IMPACT = f"""WITH {_with_outcomes('trip_records')},
per AS (SELECT source_file, COUNT(*) AS raw_rows,
               COUNT(*) FILTER (WHERE r1 AND r2 AND r3 AND r4 AND r5 AND r6 AND r7 AND r8) AS trusted_rows
        FROM outcomes GROUP BY source_file),
rep AS (SELECT *, COUNT(*) AS copies FROM trip_records GROUP BY ALL HAVING COUNT(*) > 1),
rep_outcomes AS (
  WITH {_with_outcomes('rep', ('copies',))} SELECT source_file, copies - 1 AS extra,
       r1 AND r2 AND r3 AND r4 AND r5 AND r6 AND r7 AND r8 AS ok FROM outcomes),
extra AS (SELECT source_file, SUM(extra) AS extra_raw, SUM(CASE WHEN ok THEN extra ELSE 0 END) AS extra_trusted
          FROM rep_outcomes GROUP BY source_file)
SELECT per.source_file, per.raw_rows, per.trusted_rows,
       CAST(COALESCE(extra.extra_raw, 0) AS BIGINT) AS extra_raw_copies,
       CAST(COALESCE(extra.extra_trusted, 0) AS BIGINT) AS extra_trusted_copies,
       CASE WHEN per.trusted_rows = 0 THEN CAST(0 AS DECIMAL(5,2))
            ELSE {_round_ratio('COALESCE(extra.extra_trusted, 0) * 100', 'per.trusted_rows', 2, 5)} END
         AS extra_trusted_pct
FROM per LEFT JOIN extra USING (source_file)"""


# Monthly pickups, drop-offs and revenue per zone, per borough and for the city.
ZONE_REPORT = f"""WITH {_trusted()},
ends AS (SELECT strftime(start_date, '%Y-%m') AS start_month, pickup_location_id AS location_id, 1 AS p, 0 AS d, total_amount AS amount FROM trusted
         UNION ALL
         SELECT strftime(start_date, '%Y-%m'), dropoff_location_id, 0, 1, 0 FROM trusted),
named AS (SELECT ends.*, z.Borough AS borough, z.Zone AS zone_name FROM ends LEFT JOIN taxi_zones z ON z.LocationID = ends.location_id)
SELECT start_month, 'zone' AS level, borough, CAST(location_id AS INTEGER) AS location_id, zone_name,
       CAST(SUM(p) AS BIGINT) AS pickups, CAST(SUM(d) AS BIGINT) AS dropoffs, CAST(SUM(amount) AS DECIMAL(20,2)) AS revenue
FROM named GROUP BY ALL
UNION ALL SELECT start_month, 'borough', borough, NULL, NULL, SUM(p), SUM(d), SUM(amount) FROM named GROUP BY start_month, borough
UNION ALL SELECT start_month, 'city', NULL, NULL, NULL, SUM(p), SUM(d), SUM(amount) FROM named GROUP BY start_month"""


_PAIR = "pickup_location_id, dropoff_location_id"
ODOMETER_SUSPECTS = f"""WITH {_trusted()},
pairs AS (
  SELECT {_PAIR}, count(*) AS pair_trips, {_quartile("distance_miles", 0.25)} AS q1,
    {_quartile("distance_miles", 0.5)} AS median_miles, {_quartile("distance_miles", 0.75)} AS q3
  FROM trusted WHERE pickup_location_id IS NOT NULL AND dropoff_location_id IS NOT NULL GROUP BY ALL
)
SELECT {_PAIR}, start_ts, end_ts, distance_miles, total_amount, pair_trips, median_miles,
  CAST(q3 + 3 * (q3 - q1) AS DECIMAL(14,4)) AS limit_miles
FROM trusted JOIN pairs USING ({_PAIR}) WHERE distance_miles > q3 + 3 * (q3 - q1)"""


def oracle_queries() -> dict[str, str]:
    """Query name to DuckDB SQL, for every query whose output is fully determined."""
    out = {
        "total_trips": TOTAL_TRIPS,
        "load_audit": LOAD_AUDIT,
        "full_rebuild": FULL_REBUILD_AUDIT,
        "load_raw": LOAD_RAW_COUNTS,
        "load_trusted": LOAD_TRUSTED_COUNTS,
        "discards_by_rule": DISCARDS_BY_RULE,
        "discarded_rows": DISCARDED_ROWS,
        "distance_quartiles": DISTANCE_QUARTILES,
        "distance_km_quartiles": DISTANCE_KM_QUARTILES,
        "daily_series": DAILY_SERIES,
        "daily_series_ordered": DAILY_SERIES_ORDERED,
        "monthly_distance_stats": MONTHLY_DISTANCE_STATS,
        "zone_distance_stats": ZONE_DISTANCE_STATS,
        "day_activity_all_days": DAY_ACTIVITY_ALL_DAYS,
        "days_without_trips": DAYS_WITHOUT_TRIPS,
        "derive_trip_measures": DERIVE_TRIP_MEASURES,
        "raw_null_profile": RAW_NULL_PROFILE,
        "repeated_raw_rows": REPEATED_RAW_ROWS,
        "misfiled_trips": MISFILED_TRIPS,
        "scan_months": SCAN_MONTHS,
        "speed_rule_candidates": SPEED_RULE_CANDIDATES,
        "redelivery_impact": REDELIVERY_IMPACT,
        "check_constraints": CHECK_CONSTRAINTS,
        "materialize_refined": MATERIALIZED_ROW_COUNTS,
        "reload_redelivered_months": RELOADED_FILE_COUNTS,
        "hourly_profile": HOURLY_PROFILE,
        "zone_pair_volume": ZONE_PAIR_VOLUME,
        "payment_mix": PAYMENT_MIX,
        "trusted_column_stats": TRUSTED_COLUMN_STATS,
        "duplicate_impact": DUPLICATE_IMPACT,
        "airport_flat_fare_check": AIRPORT_FLAT_FARE_CHECK,
        "tip_rate_by_payment": TIP_RATE_BY_PAYMENT,
        "revenue_reconciliation": REVENUE_RECONCILIATION,
        "restated_days": RESTATED_DAYS,
        "zone_report": ZONE_REPORT,
        "odometer_suspects": ODOMETER_SUSPECTS,
    }
    out.update(
        {
            "rule_timestamps_present": RULE_TIMESTAMPS_PRESENT,
            "rule_end_after_start": RULE_END_AFTER_START,
            "rule_start_in_period": RULE_START_IN_PERIOD,
            "rule_positive_distance": RULE_POSITIVE_DISTANCE,
            "rule_max_distance": RULE_MAX_DISTANCE,
            "rule_duration_between": RULE_DURATION_BETWEEN,
            "rule_nonnegative_total": RULE_NONNEGATIVE_TOTAL,
            "rule_max_speed": RULE_MAX_SPEED,
        }
    )
    return out
