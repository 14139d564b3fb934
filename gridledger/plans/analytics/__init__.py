"""Reports and models over races, laps and schedules."""
