"""Output sinks. Every sink writes from the executors and is idempotent across batch retries."""
