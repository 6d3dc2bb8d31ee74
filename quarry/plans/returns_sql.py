"""Reference SQL (DuckDB dialect) stating what the returns models return."""

_ORDER = ("dispatch_timestamp DESC NULLS FIRST, loaded_at DESC NULLS FIRST, "
          "load_carrier_id ASC NULLS FIRST, origin_site ASC NULLS FIRST, site_type ASC NULLS FIRST, "
          "carrier_status ASC NULLS FIRST, arrived_timestamp ASC NULLS FIRST, "
          "carrier_comments ASC NULLS FIRST, item_id ASC NULLS FIRST, item_category ASC NULLS FIRST, "
          "incoming_quality ASC NULLS FIRST, assessed_grade ASC NULLS FIRST, "
          "quality_note ASC NULLS FIRST, weight_kg ASC NULLS FIRST, routed_destination ASC NULLS FIRST")

_CLEAN = """
  load_carrier_id, dispatch_timestamp AS dispatch_date, carrier_status,
  nullif(trim(lower(carrier_comments)), '') AS comments,
  nullif(trim(origin_site), '') AS site, site_type AS type, item_id,
  item_category AS source_channel, incoming_quality AS source_quality,
  nullif(trim(lower(quality_note)), '') AS condition,
  assessed_grade AS destination_quality, routed_destination AS destination_channel,
  abs(weight_kg) AS weight_kg,
  CASE WHEN arrived_timestamp < dispatch_timestamp THEN NULL ELSE arrived_timestamp END AS inbound_date,
  CASE WHEN arrived_timestamp < dispatch_timestamp THEN NULL
       ELSE epoch(arrived_timestamp)::BIGINT - epoch(dispatch_timestamp)::BIGINT END AS transit_seconds"""

# Latest scan per (pallet, item), cleaned.
STAGED_SCANS_SQL = f"""
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY load_carrier_id, item_id ORDER BY {_ORDER}) AS rn
  FROM inbound_scans)
SELECT {_CLEAN}
FROM ranked WHERE rn = 1
"""

# Pallet dimension.
PALLET_DIMENSION_SQL = f"""
WITH stg AS ({STAGED_SCANS_SQL})
SELECT load_carrier_id, dispatch_date, carrier_status, comments, site, type, inbound_date,
       transit_seconds, count(*)::BIGINT AS total_items,
       sum(weight_kg::DECIMAL(28,10))::DECIMAL(38,2) AS total_weight_kg
FROM stg GROUP BY ALL
"""

# Item fact.
ITEM_FACT_SQL = f"""
WITH stg AS ({STAGED_SCANS_SQL})
SELECT item_id, load_carrier_id, source_channel, source_quality, condition,
       destination_quality, destination_channel, weight_kg
FROM stg
"""

# Check report over staged scans.
STAGING_CHECKS_SQL = f"""
WITH stg AS ({STAGED_SCANS_SQL}),
c AS (
  SELECT 'unique_item_id' AS check_name, 'item_id' AS "column",
         (SELECT count(*) FROM (SELECT item_id FROM stg WHERE item_id IS NOT NULL
                                GROUP BY item_id HAVING count(*) > 1)) AS failures, 'error' AS lvl
  UNION ALL SELECT 'not_null_item_id', 'item_id',
         (SELECT count(*) FROM stg WHERE item_id IS NULL), 'error'
  UNION ALL SELECT 'not_null_load_carrier_id', 'load_carrier_id',
         (SELECT count(*) FROM stg WHERE load_carrier_id IS NULL), 'error'
  UNION ALL SELECT 'accepted_values_destination_quality', 'destination_quality',
         (SELECT count(DISTINCT destination_quality) FROM stg
          WHERE destination_quality IS NOT NULL AND destination_quality NOT IN ('A','B','C','D')), 'warn')
SELECT check_name, 'stg_inbound_packages' AS model, "column", failures::BIGINT AS failures,
       CASE WHEN lvl = 'error' AND failures > 0 THEN 'error'
            WHEN lvl = 'warn' AND failures > 10 THEN 'warn' ELSE 'pass' END AS status
FROM c
"""

# Key checks on the pallet dimension and the item fact.
MART_CHECKS_SQL = f"""
WITH dim AS ({PALLET_DIMENSION_SQL}), fact AS ({ITEM_FACT_SQL}),
c AS (
  SELECT 'unique_dim_load_carrier_id' AS check_name, 'dim_load_carriers' AS model,
         'load_carrier_id' AS "column",
         (SELECT count(*) FROM (SELECT load_carrier_id FROM dim WHERE load_carrier_id IS NOT NULL
                                GROUP BY 1 HAVING count(*) > 1)) AS failures
  UNION ALL SELECT 'not_null_dim_load_carrier_id', 'dim_load_carriers', 'load_carrier_id',
         (SELECT count(*) FROM dim WHERE load_carrier_id IS NULL)
  UNION ALL SELECT 'unique_fact_item_id', 'fact_processed_items', 'item_id',
         (SELECT count(*) FROM (SELECT item_id FROM fact WHERE item_id IS NOT NULL
                                GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'not_null_fact_item_id', 'fact_processed_items', 'item_id',
         (SELECT count(*) FROM fact WHERE item_id IS NULL)
  UNION ALL SELECT 'relationship_fact_load_carrier_id', 'fact_processed_items', 'load_carrier_id',
         (SELECT count(*) FROM fact f WHERE f.load_carrier_id IS NOT NULL AND NOT EXISTS
            (SELECT 1 FROM dim d WHERE d.load_carrier_id = f.load_carrier_id)))
SELECT check_name, model, "column", failures::BIGINT AS failures,
       CASE WHEN failures > 0 THEN 'error' ELSE 'pass' END AS status
FROM c
"""

# Raw scan defects, one row per scan and defect.
SCAN_ANOMALIES_SQL = """
WITH s AS (
  SELECT *, count(*) OVER (PARTITION BY load_carrier_id, origin_site, site_type, carrier_status,
           dispatch_timestamp, arrived_timestamp, carrier_comments, item_id, item_category,
           incoming_quality, assessed_grade, quality_note, weight_kg, routed_destination,
           loaded_at) AS copies
  FROM inbound_scans)
SELECT load_carrier_id, item_id, loaded_at, 'padded_site' AS anomaly FROM s
  WHERE origin_site LIKE ' %' OR origin_site LIKE '% '
UNION ALL SELECT load_carrier_id, item_id, loaded_at, 'arrival_before_dispatch' FROM s
  WHERE arrived_timestamp < dispatch_timestamp
UNION ALL SELECT load_carrier_id, item_id, loaded_at, 'customer_return_on_fc' FROM s
  WHERE item_category = 'Customer Return' AND site_type = 'FC'
UNION ALL SELECT load_carrier_id, item_id, loaded_at, 'arrived_ungraded' FROM s
  WHERE carrier_status = 'Arrived' AND assessed_grade IS NULL
UNION ALL SELECT load_carrier_id, item_id, loaded_at, 'graded_in_transit' FROM s
  WHERE carrier_status = 'In Transit' AND assessed_grade IS NOT NULL
UNION ALL SELECT load_carrier_id, item_id, loaded_at, 'note_on_cd' FROM s
  WHERE assessed_grade IN ('C', 'D') AND quality_note IS NOT NULL
UNION ALL SELECT load_carrier_id, item_id, loaded_at, 'negative_weight' FROM s
  WHERE weight_kg < 0
UNION ALL SELECT load_carrier_id, item_id, loaded_at, 'double_scan' FROM s
  WHERE copies > 1
"""

# Grade and routing issues of staged items.
GRADE_ROUTING_SQL = f"""
WITH stg AS ({STAGED_SCANS_SQL}),
f AS (
  SELECT *,
    source_quality IN ('A','B','C','D') AND destination_quality IN ('A','B','C','D')
      AND destination_quality < source_quality AS improved,
    CASE WHEN destination_channel IS NULL THEN TRUE
         WHEN destination_quality IS NULL THEN destination_channel <> 'Pending Assessment'
         WHEN destination_quality = 'A' THEN destination_channel <> 'Outlet Store'
         WHEN destination_quality = 'B' THEN destination_channel NOT IN ('Outlet Store', 'Overstock Partner')
         WHEN destination_quality IN ('C', 'D') THEN NOT (destination_channel = 'Overstock Partner'
              OR (destination_channel = 'Recycling Partner' AND coalesce(source_channel = 'Vendor Defect', FALSE)))
         ELSE TRUE END AS wrong
  FROM stg)
SELECT load_carrier_id, item_id, source_quality, destination_quality, destination_channel,
       'grade_improved' AS issue FROM f WHERE improved
UNION ALL
SELECT load_carrier_id, item_id, source_quality, destination_quality, destination_channel,
       'wrong_destination' FROM f WHERE wrong
"""

# Transit statistics of arrived pallets per site and dispatch day.
TRANSIT_BY_SITE_SQL = f"""
WITH dim AS ({PALLET_DIMENSION_SQL})
SELECT site, dispatch_date::DATE AS dispatch_day,
       count(DISTINCT load_carrier_id)::BIGINT AS pallets,
       count(DISTINCT CASE WHEN transit_seconds IS NOT NULL THEN load_carrier_id END)::BIGINT AS valid_arrivals,
       avg(transit_seconds / 3600.0)::DOUBLE AS avg_transit_hours,
       max(transit_seconds / 3600.0)::DOUBLE AS max_transit_hours,
       ((count(DISTINCT load_carrier_id) - count(DISTINCT CASE WHEN transit_seconds IS NOT NULL
          THEN load_carrier_id END)) / count(DISTINCT load_carrier_id))::DOUBLE AS bad_arrival_share
FROM dim WHERE carrier_status = 'Arrived' GROUP BY ALL
"""

# Items staged on two or more pallets.
ITEM_PALLET_CONFLICTS_SQL = f"""
WITH stg AS ({STAGED_SCANS_SQL}),
p AS (SELECT item_id, load_carrier_id, dispatch_date, carrier_status,
             count(*) OVER (PARTITION BY item_id) AS pallets
      FROM stg WHERE item_id IS NOT NULL)
SELECT item_id, load_carrier_id, dispatch_date, carrier_status, pallets::BIGINT AS pallets
FROM p WHERE pallets >= 2
"""

# Pallet history, brute force: the snapshot source after every load, compared
# load by load.
PALLET_HISTORY_SQL = f"""
WITH loads AS (SELECT DISTINCT loaded_at AS as_of FROM inbound_scans),
seen AS (SELECT l.as_of, s.* FROM loads l JOIN inbound_scans s ON s.loaded_at <= l.as_of),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY as_of, load_carrier_id, item_id ORDER BY {_ORDER}) AS rn
  FROM seen),
cur AS (
  SELECT DISTINCT as_of, load_carrier_id, dispatch_timestamp AS dispatch_date, carrier_status,
         nullif(trim(lower(carrier_comments)), '') AS comments, nullif(trim(origin_site), '') AS site,
         CASE WHEN arrived_timestamp < dispatch_timestamp THEN NULL ELSE arrived_timestamp END AS inbound_date
  FROM ranked WHERE rn = 1),
obs AS (
  SELECT *, lag({{'s': carrier_status, 'c': comments, 'i': inbound_date}})
              OVER (PARTITION BY load_carrier_id ORDER BY as_of) AS prev,
            row_number() OVER (PARTITION BY load_carrier_id ORDER BY as_of) AS k
  FROM cur),
v AS (
  SELECT * FROM obs
  WHERE k = 1 OR prev IS DISTINCT FROM {{'s': carrier_status, 'c': comments, 'i': inbound_date}})
SELECT load_carrier_id, dispatch_date, carrier_status, comments, site, inbound_date,
       md5(load_carrier_id || '|' || strftime(timezone('UTC', as_of), '%Y-%m-%d %H:%M:%S.%f')) AS scd_id,
       as_of AS updated_at, as_of AS valid_from,
       lead(as_of) OVER (PARTITION BY load_carrier_id ORDER BY as_of) AS valid_to
FROM v
"""

# Each pallet's version valid at 2026-02-15 00:00 UTC.
PALLET_STATUS_AS_OF_SQL = f"""
WITH h AS ({PALLET_HISTORY_SQL})
SELECT load_carrier_id, dispatch_date, carrier_status, comments, site, inbound_date, valid_from, valid_to
FROM h
WHERE valid_from <= TIMESTAMPTZ '2026-02-15 00:00:00+00'
  AND (valid_to IS NULL OR TIMESTAMPTZ '2026-02-15 00:00:00+00' < valid_to)
"""

QUALITY_LOSS_SQL = f"""
WITH graded AS (
  SELECT *, CASE WHEN source_quality IN ('A', 'B', 'C', 'D') AND destination_quality IN ('A', 'B', 'C', 'D')
                 THEN ascii(destination_quality) - ascii(source_quality) END AS steps
  FROM ({STAGED_SCANS_SQL}))
SELECT site, source_channel, destination_channel, count(*) AS items, count(steps) AS graded_items,
       count(*) FILTER (steps > 0) AS downgraded_items, avg(steps) AS avg_steps_lost,
       sum(weight_kg) FILTER (steps > 0) AS downgraded_weight_kg
FROM graded GROUP BY ALL
"""

STATUS_TIMES_SQL = f"""
WITH history AS ({PALLET_HISTORY_SQL}),
marked AS (SELECT *, (lag(carrier_status) OVER w IS DISTINCT FROM carrier_status OR row_number() OVER w = 1)::INT AS starts
           FROM history WINDOW w AS (PARTITION BY load_carrier_id ORDER BY valid_from)),
stays AS (SELECT *, sum(starts) OVER (PARTITION BY load_carrier_id ORDER BY valid_from) AS stay FROM marked),
ends AS (SELECT carrier_status, min(valid_from) AS start, arg_max(struct_pack(valid_to, site), valid_from) AS last
         FROM stays GROUP BY load_carrier_id, stay, carrier_status)
SELECT last.site AS site, carrier_status, count(last.valid_to) AS ended_stays,
       avg(epoch_us(last.valid_to) - epoch_us(start)) / 3.6e9 AS avg_hours, max(epoch_us(last.valid_to) - epoch_us(start)) / 3.6e9 AS max_hours,
       count(*) - count(last.valid_to) AS open_stays,
       max(CASE WHEN last.valid_to IS NULL THEN epoch_us((SELECT max(loaded_at) FROM inbound_scans)) - epoch_us(start) END) / 3.6e9
         AS longest_open_hours
FROM ends GROUP BY last.site, carrier_status
"""
