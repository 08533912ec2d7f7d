"""Structured Streaming jobs over landed pages, Bronze records and run events.

Every job reads its source with a declared schema, keeps a checkpoint, and
merges each batch into the days that it touches.  A merge done twice changes
nothing, so a batch replayed after a failure or restart is applied once.
"""
