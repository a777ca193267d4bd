"""Structured Streaming jobs: readings totals, invoice requests, registration requests
and a monitor of regulator outcomes.

Each stream is checkpointed, and its sink is safe to replay: a micro-batch that is
processed again after a failure adds nothing twice, because rows are keyed by batch
id or anti-joined against what is already stored. No watermark drops late rows.
"""
