-- The write log without its repeated rows. Times are zone-less UTC.
SELECT DISTINCT ON (write_id)
    write_id, metric, tags, value,
    to_json(map_from_entries(list_sort(map_entries(tags))))::VARCHAR AS series_key,
    make_timestamp(epoch_us(ts)) AS ts,
    make_timestamp(epoch_us(received_at)) AS received_at
FROM points
