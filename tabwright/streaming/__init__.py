"""Tables maintained incrementally from streams.

Arbitrarily late data is accepted, so there is no watermark. The counter tables keep their messages in Spark's keyed
state and append only the rows that each batch updates. State grows with the history, so use the RocksDB state store on
a cluster, as in the recommended session settings. Replaying a batch after a failure is idempotent.
"""
