-- The change with the highest change_no of every key; copies of a change give one row.
SELECT DISTINCT table_name, user_id, business_id, date, change_no, batch_id, row_count, stars_avg, total, first_date, last_date
FROM stream_changes
QUALIFY rank() OVER (PARTITION BY table_name, user_id, business_id, date ORDER BY change_no DESC) = 1
