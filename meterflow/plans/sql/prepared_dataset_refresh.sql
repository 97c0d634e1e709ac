SELECT * EXCLUDE (position) FROM {prepared_dataset}
