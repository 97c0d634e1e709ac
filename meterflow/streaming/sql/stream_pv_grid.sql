SELECT * FROM {solar_grid}
