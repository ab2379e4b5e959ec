"""Tables that Structured Streaming updates incrementally as logs arrive.

Each class takes a folder for its checkpoint and data. ``start`` processes the streams continuously, ``catch_up``
processes the available data and stops, and ``read`` returns the table at any time, even from another application. A
stream restarted on the same folder resumes without losing or duplicating rows.
"""
