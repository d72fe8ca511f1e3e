"""Streaming jobs that update results incrementally as register rows arrive.

Rows can be reported years late, so these jobs set no watermark and never drop late data.
"""
