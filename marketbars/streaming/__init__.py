"""Structured Streaming jobs over landed bars and saved responses.

Every job keeps its progress in a checkpoint folder, so a stopped job resumes
from the last committed micro-batch: no input is lost or read twice. Jobs that
maintain a keyed table merge each micro-batch with an associative,
order-independent rule, so a micro-batch re-run after a failure changes nothing.
"""
