"""Reference SQL (DuckDB dialect) stating what the inventory and contact models return."""

_EXTRACT = ("SELECT * FROM stock_positions WHERE Category = 'Beauty' "
            "AND Lager IN ('BGL', 'Finalisierung', 'SZROV', 'OL_APS', 'Overstock')")

# Report rows: first 22 columns as text, NULL as ''.
INVENTORY_REPORT_SQL = f"""
SELECT coalesce(MainLhm, '') AS MainLhm, coalesce(sku, '') AS sku, coalesce(Category, '') AS Category,
       coalesce(description, '') AS description, coalesce(Lager, '') AS Lager,
       coalesce(bin_location, '') AS bin_location, coalesce(quantity::VARCHAR, '') AS quantity,
       coalesce(unit, '') AS unit, coalesce(batch_no, '') AS batch_no,
       coalesce(strftime(best_before, '%Y-%m-%d'), '') AS best_before,
       coalesce(strftime(received_at, '%Y-%m-%d %H:%M:%S'), '') AS received_at,
       coalesce(weight_kg::VARCHAR, '') AS weight_kg, coalesce(volume_l::VARCHAR, '') AS volume_l,
       coalesce(stock_status, '') AS stock_status, coalesce(supplier_name, '') AS supplier_name,
       coalesce(ean, '') AS ean, coalesce(unit_price::VARCHAR, '') AS unit_price,
       coalesce(currency, '') AS currency, coalesce(blocked::VARCHAR, '') AS blocked,
       coalesce(owner_code, '') AS owner_code, coalesce(handling_units::VARCHAR, '') AS handling_units,
       coalesce(strftime(last_counted, '%Y-%m-%d %H:%M:%S'), '') AS last_counted
FROM ({_EXTRACT}) WHERE regexp_matches(MainLhm, '^[0-9]')
"""

# Extracted and reported row counts.
INVENTORY_ROW_COUNTS_SQL = f"""
SELECT count(*)::BIGINT AS extracted_rows,
       count(*) FILTER (WHERE regexp_matches(MainLhm, '^[0-9]'))::BIGINT AS report_rows
FROM ({_EXTRACT})
"""

# The run record of a refresh at 2026-03-31 05:30 UTC.
INVENTORY_AUDIT_SQL = f"""
SELECT CASE WHEN e > 0 THEN 'SUCCESS' ELSE 'FAILURE' END AS status,
       CASE WHEN e > 0 THEN r ELSE 0 END::BIGINT AS rows,
       CASE WHEN e > 0 THEN '31/03/2026 07:30:00' ELSE 'Failed Run' END AS run_time,
       CASE WHEN e > 0 THEN '' ELSE 'inventory extract has no rows' END AS error_msg
FROM (SELECT count(*) AS e, count(*) FILTER (WHERE regexp_matches(MainLhm, '^[0-9]')) AS r FROM ({_EXTRACT}))
"""

# The extract with all columns, as a database read returns it.
INVENTORY_EXTRACT_SQL = _EXTRACT
