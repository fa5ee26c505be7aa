SELECT * EXCLUDE (row_no, last_date, split) FROM frame
