"""Read-only queries. Each module has DataFrame transforms and entry points that read `data_dir`."""
