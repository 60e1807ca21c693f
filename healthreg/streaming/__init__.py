"""Structured Streaming jobs over the arrival stream of work assignments and
the landing folder.

Every job keeps its progress in a checkpoint location, so a restart neither
loses nor repeats input. Stateless enrichment uses a streaming file sink,
which is exactly-once by itself. Stateful jobs use ``foreachBatch`` and
write each micro-batch's contribution under its batch id with overwrite
semantics, so a replayed batch rewrites the same files instead of adding to
them; their result tables are recomputed from those logs for the months a
batch touched and swapped in with dynamic partition overwrite.
"""
