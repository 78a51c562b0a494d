"""The courier flow through all layers, as one rerunnable step over blocks of runs.

``flow.apply_block`` applies any block of consecutive runs to the stored layers with
the result of applying them one by one; ``flow.run_batch`` applies everything landed,
and ``stream.run_stream`` applies each micro-batch of a landing folder as it arrives.
"""
