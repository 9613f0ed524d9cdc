-- Readable landed files whose physical columns miss a required, alias or
-- versioned column, or carry columns unknown to the feed contract.
WITH files AS (
    SELECT file_path, feed, partition, columns, split_part(partition, '=', 2) AS pday
    FROM landed_files
    WHERE columns IS NOT NULL
), contract AS (
    SELECT * FROM (VALUES
        ('pos_transactions',
         ['txn_id', 'txn_line_no', 'outlet_code', 'sku_code', 'event_ts', 'channel'],
         ['txn_id', 'txn_line_no', 'basket_id', 'outlet_code', 'channel', 'sku_code', 'event_ts', 'quantity',
          'unit_price', 'discount_amount', 'tax_amount', 'uom', 'payment_mode', 'till_id', 'cashier_id',
          'promo_code', 'loyalty_id', 'source_file', 'ingest_date', 'qty', 'quantity_units']),
        ('reefer_telemetry',
         ['device_id', 'reading_ts', 'telemetry_vendor', 'firmware_version', 'warehouse_code', 'gateway_id'],
         ['device_id', 'vehicle_registration', 'telemetry_vendor', 'firmware_version', 'route_code',
          'warehouse_code', 'gateway_id', 'reading_ts', 'temp_value', 'temp_unit', 'humidity_pct',
          'door_open_flag', 'battery_pct', 'gps_lat', 'gps_lon', 'dt', 'temp_c', 'temp_f']),
        ('wms_scan_events',
         ['scan_id', 'warehouse_code', 'event_type', 'order_number', 'sku_code', 'event_ts'],
         ['scan_id', 'warehouse_code', 'event_type', 'order_number', 'sku_code', 'batch_id', 'qty_cases',
          'pallet_id', 'dock_door', 'operator_id', 'handheld_device', 'event_ts', 'dt']),
        ('erp_cdc/outlet_master',
         ['outlet_code', '__op', '__op_ts', '__seq'],
         ['outlet_code', 'outlet_name', 'channel', 'outlet_format', 'city', 'route_code', 'warehouse_code',
          'credit_limit', 'credit_terms_days', 'gst_number', 'status', '__op', '__op_ts', '__seq', 'extract_date']),
        ('erp_cdc/product_master',
         ['sku_code', '__op', '__op_ts', '__seq'],
         ['sku_code', 'product_name', 'category', 'brand', 'case_pack', 'mrp', 'list_price', 'gst_rate_pct',
          'shelf_life_days', 'is_chilled', 'status', '__op', '__op_ts', '__seq', 'extract_date']),
        ('erp_cdc/sales_order_header',
         ['order_number', '__op', '__op_ts', '__seq'],
         ['order_number', 'outlet_code', 'warehouse_code', 'route_code', 'order_date', 'requested_delivery_date',
          'order_status', 'line_count', 'order_value_gross', 'discount_amount', 'tax_amount', 'source_system',
          '__op', '__op_ts', '__seq', 'extract_date'])
    ) AS t(feed, required, known)
), checked AS (
    SELECT
        f.feed,
        f.file_path AS source_file,
        TRY_CAST(f.pday AS DATE) AS partition_date,
        CASE WHEN f.feed = 'pos_transactions'
             THEN CASE WHEN f.pday < '2025-10-01' THEN 'pos-v1' ELSE 'pos-v2' END
             ELSE 'v1' END AS schema_version,
        list_sort(list_distinct(list_concat(
            list_filter(c.required, lambda x: NOT list_contains(f.columns, x)),
            CASE WHEN f.feed = 'pos_transactions' AND NOT list_has_any(f.columns, ['qty', 'quantity_units']) THEN ['quantity'] ELSE [] END,
            CASE WHEN f.feed = 'reefer_telemetry' AND NOT list_has_any(f.columns, ['temp_value', 'temp_c', 'temp_f']) THEN ['temp_value'] ELSE [] END,
            CASE WHEN f.feed = 'pos_transactions' AND f.pday < '2025-10-01' AND NOT list_contains(f.columns, 'qty') THEN ['qty']
                 WHEN f.feed = 'pos_transactions' AND f.pday >= '2025-10-01' AND NOT list_contains(f.columns, 'quantity_units') THEN ['quantity_units']
                 ELSE [] END
        ))) AS missing_columns,
        list_sort(list_distinct(list_filter(f.columns, lambda x: NOT list_contains(c.known, x)))) AS extra_columns
    FROM files f JOIN contract c USING (feed)
)
SELECT feed, source_file, partition_date, schema_version, missing_columns, extra_columns
FROM checked
WHERE len(missing_columns) > 0 OR len(extra_columns) > 0
