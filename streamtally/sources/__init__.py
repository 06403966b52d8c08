"""Readers for stored tables, topics, watched folders, sockets, agent events and JDBC tables."""
