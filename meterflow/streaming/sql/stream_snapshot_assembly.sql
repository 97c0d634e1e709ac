SELECT * FROM {assembled_snapshots}
