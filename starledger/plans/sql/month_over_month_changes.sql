SELECT * FROM month_changes
