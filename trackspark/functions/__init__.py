"""Column expressions: clocks, dates, time buckets, content ids, strict JSON and geometry."""
