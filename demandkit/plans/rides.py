"""Ride-data jobs: loading and validation, demand/supply/gap counts, joins and exports.

SQL constants beside the jobs state the same results in DuckDB SQL over the
raw tables (registered as views under their table names); the tests compare
each job with its constant.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandkit.functions.timeslots import legacy_slot_of, slot_key
from demandkit.operators import relational, relocations, retries
from demandkit.operators import rides as ops
from demandkit.session import read_table, work_path
from demandkit.sources import rides as src
from demandkit.sources.current_table import merge_into_current, read_current, versions
from demandkit.sources.order_history import merge_into_history, read_history

# ---------------------------------------------------------------------------
# Shared SQL fragments (DuckDB) for valid orders.

VALID_ORDERS_SQL = r"""
valid AS (
  SELECT *, CAST(strptime(order_time, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS order_ts
  FROM ride_requests
  WHERE regexp_full_match(order_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
    AND try_strptime(order_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL
),
slotted AS (
  SELECT *, CAST(order_ts AS DATE) AS day,
         CAST((hour(order_ts) * 60 + minute(order_ts)) // 10 + 1 AS INTEGER) AS slot,
         CASE WHEN driver_id IS NOT NULL AND driver_id <> 'NULL' THEN 1 ELSE 0 END AS is_answered,
         CASE WHEN regexp_full_match(trim(price), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
              THEN CAST(trim(price) AS DOUBLE) END AS price_num
  FROM valid
)"""


def _tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, folder, n) for n in names]


def _valid(spark: SparkSession, folder: str) -> DataFrame:
    return src.valid_orders(read_table(spark, folder, "ride_requests"))


def _clean(spark: SparkSession, folder: str, legacy: bool = False) -> DataFrame:
    return src.clean_orders(read_table(spark, folder, "ride_requests"), legacy)


def _districts(spark: SparkSession, folder: str) -> DataFrame:
    return src.district_lookup(read_table(spark, folder, "district_map"))


# ---------------------------------------------------------------------------
# Loading and validation


def time_slot(spark: SparkSession, folder: str) -> DataFrame:
    """Slot number and key of every valid order, in the default and the legacy numbering."""
    v = _valid(spark, folder)
    legacy = legacy_slot_of("order_ts")
    return v.select(
        "order_id", "order_time", "day", "slot", "time_slot",
        legacy.alias("legacy_slot"), slot_key("day", legacy).alias("legacy_key"),
    )


TIME_SLOT_SQL = "WITH " + VALID_ORDERS_SQL + r"""
, leg AS (
  SELECT *, (CASE WHEN hour(order_ts) = 12 THEN 0 ELSE hour(order_ts) END * 60 + minute(order_ts)) // 10 AS q
  FROM slotted
)
SELECT order_id, order_time, day, slot,
       strftime(day, '%Y-%m-%d') || '-' || CAST(slot AS VARCHAR) AS time_slot,
       CAST(CASE WHEN q = 0 THEN 0 ELSE q + 1 END AS INTEGER) AS legacy_slot,
       strftime(day, '%Y-%m-%d') || '-' || CAST(CASE WHEN q = 0 THEN 0 ELSE q + 1 END AS VARCHAR) AS legacy_key
FROM leg
"""


def write_clean_orders(spark: SparkSession, raw: DataFrame, out_dir: str, whole: bool = False) -> tuple[str, str]:
    """Write the clean order table (partitioned by day) and the quarantine beside it.

    Returns the two paths.  Rerunning over the same days replaces those days;
    with ``whole`` it replaces the table.
    """
    clean_path, quarantine_path = f"{out_dir}/orders", f"{out_dir}/orders_quarantine"
    src.write_partitioned(src.clean_orders(raw), clean_path, whole=whole)
    src.quarantine_orders(raw).write.mode("overwrite").parquet(quarantine_path)
    return clean_path, quarantine_path


def load_ride_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Validate, type and slot raw orders; write them partitioned by day; return the written table."""
    out_dir = work_path(spark, "ride_tables")
    clean_path, _ = write_clean_orders(spark, read_table(spark, folder, "ride_requests"), out_dir)
    return src.read_clean_orders(spark, clean_path)


LOAD_RIDE_REQUESTS_SQL = "WITH " + VALID_ORDERS_SQL + r"""
SELECT order_id, CASE WHEN driver_id = 'NULL' THEN NULL ELSE driver_id END AS driver_id,
       passenger_id, start_district, dest_district, price_num AS price, order_ts, day, slot,
       strftime(day, '%Y-%m-%d') || '-' || CAST(slot AS VARCHAR) AS time_slot, ingested_at
FROM slotted
"""


def quarantine_bad_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Raw order rows failing validation, with the first failing check as the reason."""
    return src.quarantine_orders(read_table(spark, folder, "ride_requests"))


QUARANTINE_BAD_ORDERS_SQL = r"""
SELECT *, CASE
    WHEN NOT coalesce(regexp_full_match(order_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}'), false)
         OR try_strptime(order_time, '%Y-%m-%d %H:%M:%S') IS NULL THEN 'bad_time'
    WHEN trim(price) <> '' AND NOT regexp_full_match(trim(price), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN 'bad_price'
  END AS reason
FROM ride_requests
WHERE (NOT coalesce(regexp_full_match(order_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}'), false)
       OR try_strptime(order_time, '%Y-%m-%d %H:%M:%S') IS NULL)
   OR (trim(price) <> '' AND NOT regexp_full_match(trim(price), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'))
"""


def upsert_current_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Merge every order delivery into a fresh current-state table; return the latest version of each order."""
    table = work_path(spark, "current_orders")
    merge_into_current(versions(read_table(spark, folder, "ride_requests")), table, batch=0)
    return read_current(spark, table)


CURRENT_ORDERS_SQL = r"""
current AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY
        ingested_at DESC, is_answered DESC,
        CASE WHEN is_answered = 1 THEN driver_id END DESC NULLS LAST,
        price DESC NULLS LAST, passenger_id DESC NULLS LAST, start_district DESC NULLS LAST,
        dest_district DESC NULLS LAST, order_time DESC NULLS LAST) AS rn
    FROM slotted) WHERE rn = 1
)"""

UPSERT_CURRENT_ORDERS_SQL = "WITH " + VALID_ORDERS_SQL + "," + CURRENT_ORDERS_SQL + r"""
SELECT order_id, CASE WHEN is_answered = 1 THEN driver_id END AS driver_id,
       passenger_id, start_district, dest_district, price_num AS price, order_ts, day, slot,
       strftime(day, '%Y-%m-%d') || '-' || CAST(slot AS VARCHAR) AS time_slot, ingested_at
FROM current
"""


def load_district_map(spark: SparkSession, folder: str) -> DataFrame:
    """District lookup, one row per hash."""
    return _districts(spark, folder)


LOAD_DISTRICT_MAP_SQL = """
SELECT district_hash, min(district_id) AS district_id FROM district_map GROUP BY district_hash
"""


def load_district_poi(spark: SparkSession, folder: str) -> DataFrame:
    """Point-of-interest facilities, one row per district."""
    return src.poi_per_district(read_table(spark, folder, "district_poi"))


LOAD_DISTRICT_POI_SQL = """
SELECT district_hash, poi_class, more_classes, CAST(len(more_classes) + 1 AS INTEGER) AS n_classes
FROM (
  SELECT *, row_number() OVER (PARTITION BY district_hash
                               ORDER BY poi_class, array_to_string(more_classes, chr(9))) AS rn
  FROM district_poi) WHERE rn = 1
"""


def load_traffic_jams(spark: SparkSession, folder: str) -> DataFrame:
    """Typed, slotted traffic readings."""
    return src.traffic_readings(read_table(spark, folder, "traffic_jams")).select(
        "district_hash", "tj_level", "level1_roads", "more_levels", "tj_ts", "day", "slot")


TRAFFIC_SQL = r"""
traffic AS (
  SELECT district_hash, trim(tj_level) AS tj_level,
         CASE WHEN regexp_full_match(trim(tj_level), '[^:]*:\s*[0-9]+')
              THEN TRY_CAST(regexp_extract(trim(tj_level), ':\s*([0-9]+)$', 1) AS INTEGER) END AS level1_roads,
         more_levels,
         CAST(strptime(tj_time, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS tj_ts
  FROM traffic_jams
  WHERE regexp_full_match(tj_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
    AND try_strptime(tj_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL
),
traffic_slotted AS (
  SELECT *, CAST(tj_ts AS DATE) AS day, CAST((hour(tj_ts) * 60 + minute(tj_ts)) // 10 + 1 AS INTEGER) AS slot
  FROM traffic
)"""

LOAD_TRAFFIC_JAMS_SQL = "WITH " + TRAFFIC_SQL + """
SELECT district_hash, tj_level, level1_roads, more_levels, tj_ts, day, slot FROM traffic_slotted
"""


def load_weather_log(spark: SparkSession, folder: str) -> DataFrame:
    """One weather reading per ten-minute slot."""
    return src.weather_per_slot(read_table(spark, folder, "weather_log"))


WEATHER_SQL = r"""
weather_slots AS (
  SELECT day, slot, report_ts, weather, temperature, pm25, n_readings FROM (
    SELECT *, row_number() OVER (PARTITION BY day, slot ORDER BY report_ts DESC,
             weather DESC NULLS LAST, temperature DESC NULLS LAST, pm25 DESC NULLS LAST) AS rn,
           count(*) OVER (PARTITION BY day, slot) AS n_readings
    FROM (
      SELECT CAST(strptime(report_time, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS report_ts, weather, temperature, pm25,
             CAST(CAST(strptime(report_time, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS DATE) AS day,
             CAST((hour(CAST(strptime(report_time, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP)) * 60
                   + minute(CAST(strptime(report_time, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP))) // 10 + 1 AS INTEGER) AS slot
      FROM weather_log
      WHERE regexp_full_match(report_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
        AND try_strptime(report_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL)
  ) WHERE rn = 1
)"""

LOAD_WEATHER_LOG_SQL = "WITH " + WEATHER_SQL + """
SELECT * FROM weather_slots
"""


def prepare_ride_tables(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Entry job: validate all five ride inputs and write the clean tables.

    Writes orders (partitioned by day) with their quarantine, districts,
    facilities, traffic readings and weather slots under ``out_dir`` (a new
    folder under the shared folder by default), overwriting earlier output.
    Returns one row per written table with its row count, counted from the
    written files.
    """
    out_dir = out_dir or work_path(spark, "ride_tables")
    raw_orders = read_table(spark, folder, "ride_requests")
    clean_path, quarantine_path = write_clean_orders(spark, raw_orders, out_dir, whole=True)
    others = {
        "district_map": load_district_map(spark, folder),
        "district_poi": load_district_poi(spark, folder),
        "traffic_jams": load_traffic_jams(spark, folder),
        "weather_log": load_weather_log(spark, folder),
    }
    paths = {"ride_requests": clean_path, "orders_quarantine": quarantine_path}
    for name, df in others.items():
        path = f"{out_dir}/{name}"
        if name == "traffic_jams":
            src.write_partitioned(df, path, whole=True)
        else:
            df.write.mode("overwrite").parquet(path)
        paths[name] = path
    counts = [(name, spark.read.parquet(path).count()) for name, path in paths.items()]
    return spark.createDataFrame(counts, "table_name string, rows bigint")


# ---------------------------------------------------------------------------
# Counts per slot


def demand_per_slot(spark: SparkSession, folder: str) -> DataFrame:
    """City-wide order rows per slot."""
    return ops.demand_per_slot(_valid(spark, folder))


DEMAND_PER_SLOT_SQL = "WITH " + VALID_ORDERS_SQL + r"""
SELECT strftime(day, '%Y-%m-%d') || '-' || CAST(slot AS VARCHAR) AS time_slot, day, slot, count(*) AS demand
FROM slotted GROUP BY day, slot
"""


def supply_per_slot(spark: SparkSession, folder: str) -> DataFrame:
    """City-wide answered order rows per slot."""
    return ops.supply_per_slot(_valid(spark, folder))


SUPPLY_PER_SLOT_SQL = "WITH " + VALID_ORDERS_SQL + r"""
SELECT strftime(day, '%Y-%m-%d') || '-' || CAST(slot AS VARCHAR) AS time_slot, day, slot, count(*) AS supply
FROM slotted WHERE is_answered = 1 GROUP BY day, slot
"""


def demand_supply(spark: SparkSession, folder: str) -> DataFrame:
    """City-wide demand, supply and gap per slot."""
    return ops.demand_supply(_valid(spark, folder))


DEMAND_SUPPLY_SQL = "WITH " + VALID_ORDERS_SQL + r"""
SELECT strftime(day, '%Y-%m-%d') || '-' || CAST(slot AS VARCHAR) AS time_slot, day, slot,
       count(*) AS demand, CAST(sum(is_answered) AS BIGINT) AS supply,
       count(*) - CAST(sum(is_answered) AS BIGINT) AS gap
FROM slotted GROUP BY day, slot
"""


def filter_answered(spark: SparkSession, folder: str) -> DataFrame:
    """Raw order rows a driver answered, all columns unchanged."""
    return read_table(spark, folder, "ride_requests").where(src.answered("driver_id"))


FILTER_ANSWERED_SQL = """
SELECT * FROM ride_requests WHERE driver_id IS NOT NULL AND driver_id <> 'NULL'
"""


def district_slot_gap(spark: SparkSession, folder: str, legacy: bool = False) -> DataFrame:
    """Flagship: distinct requests, answered requests and gap per start district and slot.

    ``legacy=True`` uses the legacy slot numbering (12-hour reading, first slot 0).
    """
    return ops.district_slot_gap(_clean(spark, folder, legacy), _districts(spark, folder))


GAPS_SQL = r"""
per_order AS (
  SELECT start_district, day, slot, order_id, max(is_answered) AS answered
  FROM slotted GROUP BY ALL
),
gaps AS (
  SELECT g.start_district AS district_hash, d.district_id, g.day, g.slot, g.demand, g.supply,
         g.demand - g.supply AS gap
  FROM (SELECT start_district, day, slot, count(*) AS demand, CAST(sum(answered) AS BIGINT) AS supply
        FROM per_order GROUP BY ALL) g
  LEFT JOIN (SELECT district_hash, min(district_id) AS district_id FROM district_map GROUP BY 1) d
    ON g.start_district = d.district_hash
)"""

DISTRICT_SLOT_GAP_SQL = "WITH " + VALID_ORDERS_SQL + "," + GAPS_SQL + """
SELECT * FROM gaps
"""


LEGACY_DISTRICT_SLOT_GAP_SQL = DISTRICT_SLOT_GAP_SQL.replace(
    "CAST((hour(order_ts) * 60 + minute(order_ts)) // 10 + 1 AS INTEGER) AS slot",
    "CAST(CASE WHEN (CASE WHEN hour(order_ts) = 12 THEN 0 ELSE hour(order_ts) END * 60 + minute(order_ts)) // 10 = 0"
    " THEN 0 ELSE (CASE WHEN hour(order_ts) = 12 THEN 0 ELSE hour(order_ts) END * 60 + minute(order_ts)) // 10 + 1"
    " END AS INTEGER) AS slot")


def top_gap_slots(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ten district slots with the most unanswered requests."""
    return ops.top_gap_slots(district_slot_gap(spark, folder), k)


TOP_GAP_SLOTS_SQL = "WITH " + VALID_ORDERS_SQL + "," + GAPS_SQL + """
SELECT CAST(row_number() OVER (ORDER BY gap DESC, district_hash, day, slot) AS INTEGER) AS rank, *
FROM gaps ORDER BY gap DESC, district_hash, day, slot LIMIT 10
"""


def district_daily_report(spark: SparkSession, folder: str) -> DataFrame:
    """Daily requests, answers, answer rate, mean fare and passengers per start district."""
    current = ops.current_orders(versions(read_table(spark, folder, "ride_requests")))
    return ops.district_daily_report(current, _districts(spark, folder))


DISTRICT_DAILY_REPORT_SQL = "WITH " + VALID_ORDERS_SQL + "," + CURRENT_ORDERS_SQL + """
SELECT c.start_district AS district_hash, d.district_id, c.day, count(*) AS orders,
       CAST(sum(c.is_answered) AS BIGINT) AS answered,
       CAST(sum(c.is_answered) AS DOUBLE) / count(*) AS answer_rate,
       avg(c.price_num) AS mean_price, count(DISTINCT c.passenger_id) AS passengers
FROM current c
LEFT JOIN (SELECT district_hash, min(district_id) AS district_id FROM district_map GROUP BY 1) d
  ON c.start_district = d.district_hash
GROUP BY c.start_district, d.district_id, c.day
"""


def approx_distinct_passengers(spark: SparkSession, folder: str) -> DataFrame:
    """Sketch-estimated distinct passengers and exact distinct orders per start district and day."""
    return ops.approx_distinct_passengers(_valid(spark, folder))


def approx_price_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th percentile fare per start district."""
    return ops.approx_price_quantiles(_clean(spark, folder))


def late_arrivals(spark: SparkSession, folder: str, limit_seconds: int = 3600) -> DataFrame:
    """Rows, late rows and largest lag per order day."""
    return ops.late_arrivals(_valid(spark, folder), limit_seconds)


LATE_ARRIVALS_SQL = "WITH " + VALID_ORDERS_SQL + """
SELECT day, count(*) AS rows,
       count(*) FILTER (WHERE epoch_us(ingested_at) - epoch_us(order_ts) > CAST(3600000000 AS BIGINT)) AS late_rows,
       CAST(floor(max(epoch_us(ingested_at) - epoch_us(order_ts)) / 1000000) AS BIGINT) AS max_lag_seconds
FROM slotted GROUP BY day
"""


def unknown_district_orders(spark: SparkSession, folder: str) -> DataFrame:
    """District hashes in orders that the lookup does not know, with use counts."""
    raw = read_table(spark, folder, "ride_requests")
    return ops.unknown_district_orders(raw, read_table(spark, folder, "district_map"))


UNKNOWN_DISTRICT_ORDERS_SQL = """
SELECT role, district_hash, count(*) AS rows, count(DISTINCT order_id) AS orders FROM (
  SELECT 'start' AS role, start_district AS district_hash, order_id FROM ride_requests
  UNION ALL
  SELECT 'dest' AS role, dest_district AS district_hash, order_id FROM ride_requests
) u
WHERE district_hash NOT IN (SELECT district_hash FROM district_map)
GROUP BY role, district_hash
"""


def districts_without_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """Known districts with no traffic reading at all."""
    districts, traffic = _tables(spark, folder, "district_map", "traffic_jams")
    return ops.districts_without_traffic(src.district_lookup(districts), traffic)


DISTRICTS_WITHOUT_TRAFFIC_SQL = """
SELECT district_hash, min(district_id) AS district_id FROM district_map
WHERE district_hash NOT IN (SELECT district_hash FROM traffic_jams)
GROUP BY district_hash
"""


def district_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """Every known district with its raw traffic readings (left join)."""
    districts, traffic = _tables(spark, folder, "district_map", "traffic_jams")
    return ops.district_traffic(districts, traffic)


DISTRICT_TRAFFIC_SQL = """
SELECT d.district_hash, d.district_id, t.tj_level, t.more_levels, t.tj_time
FROM district_map d LEFT JOIN traffic_jams t ON d.district_hash = t.district_hash
"""


def orders_with_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Each valid order row with its slot's weather reading."""
    weather = src.weather_per_slot(read_table(spark, folder, "weather_log"))
    return ops.orders_with_weather(_valid(spark, folder), weather)


ORDERS_WITH_WEATHER_SQL = "WITH " + VALID_ORDERS_SQL + "," + WEATHER_SQL + """
SELECT o.order_id, CASE WHEN o.is_answered = 1 THEN o.driver_id END AS driver_id, o.start_district,
       o.day, o.slot, w.weather, w.temperature, w.pm25
FROM slotted o LEFT JOIN weather_slots w ON o.day = w.day AND o.slot = w.slot
"""


def weather_answer_rate(spark: SparkSession, folder: str) -> DataFrame:
    """How the share of answered requests changes with the weather of the request's slot."""
    weather = src.weather_per_slot(read_table(spark, folder, "weather_log"))
    return ops.answer_rate_by_weather(ops.orders_with_weather(_valid(spark, folder), weather))


WEATHER_ANSWER_RATE_SQL = "WITH " + VALID_ORDERS_SQL + "," + WEATHER_SQL + """
SELECT w.weather, count(*) AS orders, CAST(sum(o.is_answered) AS BIGINT) AS answered,
       CAST(sum(o.is_answered) AS DOUBLE) / count(*) AS answer_rate
FROM slotted o LEFT JOIN weather_slots w ON o.day = w.day AND o.slot = w.slot
GROUP BY w.weather
"""


def flat_from(orders: DataFrame, districts: DataFrame, poi: DataFrame, traffic: DataFrame, weather: DataFrame) -> DataFrame:
    """The flattened order table of five raw tables, with its ``day`` column."""
    return ops.flatten_orders(ops.typed_versions(ops.latest_orders(versions(orders))), src.district_lookup(districts), src.poi_per_district(poi),
                              src.traffic_readings(traffic), src.weather_per_slot(weather))


def flat_orders(spark: SparkSession, folder: str, orders: str = "ride_requests", traffic: str = "traffic_jams",
                weather: str = "weather_log") -> DataFrame:
    """The flattened order table with its ``day`` column (not written)."""
    return flat_from(*_tables(spark, folder, orders, "district_map", "district_poi", traffic, weather))


def flatten_orders(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """One wide row per current order; written partitioned by day and returned read back."""
    out_path = out_path or work_path(spark, "flat_orders")
    flat = flat_orders(spark, folder)
    src.write_partitioned(flat, out_path, whole=True)
    return spark.read.parquet(out_path).select(*[c for c in flat.columns if c != "day"])


FLATTEN_ORDERS_SQL = "WITH " + VALID_ORDERS_SQL + "," + CURRENT_ORDERS_SQL + "," + TRAFFIC_SQL + "," + WEATHER_SQL + r""",
dmap AS (SELECT district_hash, min(district_id) AS district_id FROM district_map GROUP BY 1),
levels AS (
  SELECT district_hash, day, slot, tj_level FROM (
    SELECT *, row_number() OVER (PARTITION BY district_hash, day, slot
                                 ORDER BY tj_ts DESC, tj_level DESC NULLS LAST) AS rn
    FROM traffic_slotted) WHERE rn = 1
),
poi AS (
  SELECT district_hash, poi_class FROM (
    SELECT *, row_number() OVER (PARTITION BY district_hash
                                 ORDER BY poi_class, array_to_string(more_classes, chr(9))) AS rn
    FROM district_poi) WHERE rn = 1
)
SELECT c.order_id, CASE WHEN c.is_answered = 1 THEN c.driver_id END AS driver_id, c.passenger_id,
       c.start_district AS start_region, ds.district_id AS start_region_id, ls.tj_level AS start_region_tj_level,
       c.dest_district AS dest_region, dd.district_id AS dest_region_id, ld.tj_level AS dest_region_tj_level,
       c.price_num AS price, w.weather, w.temperature, w.pm25 AS pm2p5, p.poi_class,
       strftime(c.day, '%Y-%m-%d') || '-' || CAST(c.slot AS VARCHAR) AS time_slot
FROM current c
LEFT JOIN dmap ds ON c.start_district = ds.district_hash
LEFT JOIN dmap dd ON c.dest_district = dd.district_hash
LEFT JOIN levels ls ON c.start_district = ls.district_hash AND c.day = ls.day AND c.slot = ls.slot
LEFT JOIN levels ld ON c.dest_district = ld.district_hash AND c.day = ld.day AND c.slot = ld.slot
LEFT JOIN weather_slots w ON c.day = w.day AND c.slot = w.slot
LEFT JOIN poi p ON c.start_district = p.district_hash
"""


def passenger_retries(spark: SparkSession, folder: str, within_seconds: int = 600) -> DataFrame:
    """How much of each district's daily gap is passengers asking again, and how many wishes for a ride were never met."""
    return retries.passenger_retries(ops.current_orders(versions(read_table(spark, folder, "ride_requests"))), within_seconds)


PASSENGER_RETRIES_SQL = "WITH " + VALID_ORDERS_SQL + "," + CURRENT_ORDERS_SQL + """,
marked AS (
  SELECT *, coalesce(lag(is_answered) OVER w = 0 AND order_ts - lag(order_ts) OVER w <= INTERVAL 600 SECOND, false) AS is_retry
  FROM current WINDOW w AS (PARTITION BY passenger_id ORDER BY order_ts, order_id)
),
numbered AS (
  SELECT *, sum(CASE WHEN is_retry THEN 0 ELSE 1 END) OVER (PARTITION BY passenger_id ORDER BY order_ts, order_id) AS wish FROM marked
),
wishes AS (
  SELECT arg_min(start_district, (order_ts, order_id)) AS district_hash, arg_min(day, (order_ts, order_id)) AS day,
         count(*) AS orders, sum(1 - is_answered) AS unanswered, arg_max(1 - is_answered, (order_ts, order_id)) AS unmet
  FROM numbered GROUP BY passenger_id, wish
)
SELECT district_hash, day, count(*) AS wishes, CAST(sum(orders) AS BIGINT) AS orders, CAST(sum(unanswered) AS BIGINT) AS unanswered,
       CAST(sum(unmet) AS BIGINT) AS unmet
FROM wishes GROUP BY ALL
"""


def driver_relocations(spark: SparkSession, folder: str) -> DataFrame:
    """Between which districts drivers move without a passenger, from the end of one ride to the start of the next."""
    current = ops.current_orders(versions(read_table(spark, folder, "ride_requests")))
    return relocations.driver_relocations(current, _districts(spark, folder))


DRIVER_RELOCATIONS_SQL = "WITH " + VALID_ORDERS_SQL + "," + CURRENT_ORDERS_SQL + """,
dmap AS (SELECT district_hash, min(district_id) AS district_id FROM district_map GROUP BY 1),
moves AS (
  SELECT driver_id, lag(dest_district) OVER w AS from_hash, start_district AS to_hash, order_ts,
         lag(order_ts) OVER w AS before
  FROM current WHERE is_answered = 1 WINDOW w AS (PARTITION BY driver_id ORDER BY order_ts, order_id)
)
SELECT from_hash, to_hash, f.district_id AS from_id, t.district_id AS to_id, count(*) AS moves,
       count(DISTINCT driver_id) AS drivers, avg(epoch(order_ts) - epoch(before)) AS mean_pause
FROM moves LEFT JOIN dmap f ON f.district_hash = from_hash LEFT JOIN dmap t ON t.district_hash = to_hash
WHERE before IS NOT NULL GROUP BY ALL
"""


def order_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every state that an order has had, with the time span in which it held, to rebuild any past report."""
    table = work_path(spark, "order_history")
    merge_into_history(versions(read_table(spark, folder, "ride_requests")), table, batch=0)
    return read_history(spark, table)


ORDER_HISTORY_SQL = "WITH " + VALID_ORDERS_SQL + "," + CURRENT_ORDERS_SQL.replace(
    "current AS", "states AS").replace("BY order_id ORDER", "BY order_id, ingested_at ORDER") + """,
typed AS (
  SELECT order_id, CASE WHEN is_answered = 1 THEN driver_id END AS driver_id, passenger_id, start_district, dest_district,
         price_num AS price, order_ts, day, slot, strftime(day, '%Y-%m-%d') || '-' || CAST(slot AS VARCHAR) AS time_slot, ingested_at
  FROM states
),
marked AS (
  SELECT *, row(driver_id, passenger_id, start_district, dest_district, price, order_ts) AS state,
         lag(state) OVER (PARTITION BY order_id ORDER BY ingested_at) AS before
  FROM typed
)
SELECT * EXCLUDE (ingested_at, state, before), ingested_at AS valid_from,
       lead(ingested_at) OVER (PARTITION BY order_id ORDER BY ingested_at) AS valid_to
FROM marked WHERE state IS DISTINCT FROM before
"""


# ---------------------------------------------------------------------------
# Sinks


def write_gap_csv(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """Write city-wide demand per slot as headed CSV (``time,count``), replacing earlier output."""
    out_path = out_path or work_path(spark, "demand_csv")
    counts = demand_per_slot(spark, folder).select(F.col("time_slot").alias("time"), F.col("demand").alias("count"))
    counts.write.mode("overwrite").option("header", True).csv(out_path)
    return spark.read.schema("time string, count bigint").option("header", True).csv(out_path)


WRITE_GAP_CSV_SQL = "WITH " + VALID_ORDERS_SQL + r"""
SELECT strftime(day, '%Y-%m-%d') || '-' || CAST(slot AS VARCHAR) AS time, count(*) AS count
FROM slotted GROUP BY day, slot
"""


def export_flat_text(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """Export the flattened orders as comma-separated text lines; return the lines read back."""
    out_path = out_path or work_path(spark, "flat_text")
    flat = flat_orders(spark, folder).drop("day")
    relational.to_csv_lines(flat).write.mode("overwrite").text(out_path)
    return spark.read.text(out_path)


# ---------------------------------------------------------------------------
# District joins


def _district_poi_join(spark: SparkSession, folder: str, how: str) -> DataFrame:
    districts, poi = _tables(spark, folder, "district_map", "district_poi")
    return relational.join_on_key(
        src.district_lookup(districts), poi.select("district_hash", "poi_class"), "district_hash", how
    ).select("district_hash", "district_id", "poi_class")


def join_left(spark: SparkSession, folder: str) -> DataFrame:
    """Districts left-joined to their facility rows."""
    return _district_poi_join(spark, folder, "left")


def join_right(spark: SparkSession, folder: str) -> DataFrame:
    """Districts right-joined to their facility rows."""
    return _district_poi_join(spark, folder, "right")


def join_inner(spark: SparkSession, folder: str) -> DataFrame:
    """Districts inner-joined to their facility rows."""
    return _district_poi_join(spark, folder, "inner")


def join_full(spark: SparkSession, folder: str) -> DataFrame:
    """Districts full-outer-joined to their facility rows."""
    return _district_poi_join(spark, folder, "full")


def _district_poi_join_sql(kind: str) -> str:
    return f"""
SELECT coalesce(d.district_hash, p.district_hash) AS district_hash, d.district_id, p.poi_class
FROM (SELECT district_hash, min(district_id) AS district_id FROM district_map GROUP BY 1) d
{kind} JOIN district_poi p ON d.district_hash = p.district_hash
"""


JOIN_LEFT_SQL = _district_poi_join_sql("LEFT")
JOIN_RIGHT_SQL = _district_poi_join_sql("RIGHT")
JOIN_INNER_SQL = _district_poi_join_sql("INNER")
JOIN_FULL_SQL = _district_poi_join_sql("FULL")
