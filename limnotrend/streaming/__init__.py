"""Jobs that incrementally update stored tables as deliveries arrive.

Each call processes the data that has arrived since the last call with the same ``output_dir``, then
stops. Laboratory results can arrive years late and must still be included, so no watermarks are used.
"""
