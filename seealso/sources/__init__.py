"""Readers and writers: input tables, output tables, scratch space and JDBC."""
