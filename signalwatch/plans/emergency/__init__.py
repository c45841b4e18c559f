"""Emergency department monitoring based on wait times, satisfaction, staffing and visit outcomes.

LWBS stands for "left without being seen". The transformations expect visits in the format
returned by ``scoring.prepare_visits``.
"""
