"""Distance learning analytics: enrolments, results, submissions and virtual learning environment (VLE) activity.

A *course* is identified by ``code_module`` and ``code_presentation`` (the term in which it runs).
"""
