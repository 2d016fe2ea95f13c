"""Structured Streaming jobs that consume the message topics and the change log.

Events can arrive a year late and must still be counted, so no job uses a watermark. Every job checkpoints
its progress, and replaying a batch after a failure is idempotent.
"""
