"""Column expressions shared by the metrics: status classes, call rules, time buckets, ranks."""
