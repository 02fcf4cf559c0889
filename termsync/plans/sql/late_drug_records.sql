-- Distinct drug records that arrived more than a day after their event time.
SELECT record_id, site_id, recorded_at, loaded_at,
       (epoch_us(loaded_at) - epoch_us(recorded_at)) / 3600000000.0 AS delay_hours
FROM (SELECT DISTINCT * FROM drug_records) d
WHERE (epoch_us(loaded_at) - epoch_us(recorded_at)) / 3600000000.0 > 24
