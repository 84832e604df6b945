"""Structured Streaming jobs: availability notifications and order status feeds.

Every stream reads its table folder as a file source with a declared schema and keeps its state and
progress in a checkpoint under the session's shared checkpoint folder.  What it gives out goes to a table
that counts every batch once, also when it is written again after a failure, and that merges its parts as
they add up.  Run with `trigger(availableNow=True)` a stream replays everything present and stops; run
continuously it follows new files.
"""
