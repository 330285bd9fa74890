SELECT * FROM event_time_windows
