SELECT icao24, callsign, origin_country, time_position, longitude, latitude, baro_altitude, velocity, vertical_rate, ingest_ts FROM clean_states WHERE baro_altitude > 15000 OR velocity > 400 OR vertical_rate > 25 OR vertical_rate < -25
