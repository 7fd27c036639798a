"""Log data sources: topics, sockets, text archives and stored tables."""
