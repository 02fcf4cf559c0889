-- Distinct drug records.
SELECT DISTINCT * FROM drug_records
