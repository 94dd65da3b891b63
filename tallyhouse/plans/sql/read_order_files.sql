SELECT * EXCLUDE (batch_date, note) FROM file_records
