"""Jobs that publish datasets: the full refresh, its four stages, and incremental updates of its outputs."""
