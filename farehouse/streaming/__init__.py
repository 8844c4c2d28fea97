"""Streaming jobs that incrementally update warehouse tables as files arrive.

Trips can arrive weeks or months late and must still be counted, so no watermark could ever evict
state, and a state store would be an unbounded duplicate of the output. The output table therefore
serves as the state: each micro-batch is pre-aggregated with a batch plan and merged into only the
affected days. Each function starts and returns a streaming query; see
:func:`farehouse.streaming.batches.start_stream` for when it terminates.
"""
