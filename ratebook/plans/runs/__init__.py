"""Run auditing and notifications."""
