-- uses: meter_records
SELECT * FROM meter_records
