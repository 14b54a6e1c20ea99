"""Streaming jobs that incrementally update stored tables.

The market revises prices months later, so no job uses a watermark and late data is never dropped.
State that is much smaller than the feed (hours, plants) is held in Spark's state store. When the
state is as large as the result (plant-days, readings), the stored table serves as the state, and
each micro-batch is committed with its batch ID so that replays are idempotent.
"""
