"""Behavioural analytics based only on the activity log: sessions, audience size and service load."""
