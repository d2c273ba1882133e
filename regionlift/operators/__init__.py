"""DataFrame transformations from nested events to labelled sessions and marts, plus shared report helpers.

Lookup tables have no broadcast hints. Spark broadcasts them only when they are smaller than
`spark.sql.autoBroadcastJoinThreshold`; otherwise it shuffles, and adaptive query execution handles skewed keys.
"""
