"""Readers and writers: tables, text records, Kafka, sockets, console, message logs,
snapshot reports and write-once micro-batch folders."""
