"""Structured Streaming jobs that process new fact table files as they arrive.

Billing facts arrive months after the visit and corrections even later, so these jobs do not use
watermarks. Each job persists its state in its stored table. Results are independent of arrival
order and micro-batch boundaries, and every job resumes from its checkpoint after a restart.
"""
