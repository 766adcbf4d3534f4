SELECT load_id, page_number, record_no, vendor_id AS vendorid,
       pickup_datetime AS tpep_pickup_datetime, total_amount
FROM api_core JOIN followed USING (source, load_id, page_offset)
WHERE source = 'yellow'
