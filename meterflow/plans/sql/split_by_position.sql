SELECT reading_id, series_id, ts, position, split_index, split FROM {split_readings}
