"""Structured Streaming queries for the intraday feed.

Bar corrections arrive days late, and the data is skewed: one symbol can make up a third of the feed.
A watermark would drop the late corrections, and per-key stateful operators would put the hot key in
one task. Streams that need complete results therefore keep their state in time-partitioned warehouse
tables and merge each micro-batch into them with ordinary distributed joins and aggregations.
"""
