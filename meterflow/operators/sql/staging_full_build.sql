SELECT * FROM staged_trips
