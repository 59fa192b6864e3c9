"""Structured Streaming jobs over the detection log.

The log (a Kafka topic in production, or a folder of landed log segments)
is decoded with the declared detection schema; invalid messages go to a
quarantine table. One query archives every valid message, before any dedup,
as Parquet folders by event date and location. A second query drops
repeated detection ids within an event-time retry window, keeps known
locations with their labels, and appends each micro-batch to the serving
table so that a retried batch replaces its own output instead of adding to
it. A third, optional query keeps an earliest-copy changelog of counts.
"""
