"""Tables maintained incrementally from streams of tickets and ticket updates.

Late-arriving tickets are never dropped, so no stream uses a watermark. Each stream stores its
checkpoint in the warehouse that it writes to, and resumes from there.
"""
