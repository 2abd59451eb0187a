"""Structured Streaming jobs: tables kept current while annotation and homolog rows arrive.

Each job reads its input folder as a file stream, keeps its progress and operator state in a
checkpoint folder (state in RocksDB), and writes through an exactly-once sink, so stopping and
restarting loses and repeats nothing. ``trigger`` defaults to ``availableNow``: process everything
present, in as many micro-batches as the source limits allow, then stop.
"""
