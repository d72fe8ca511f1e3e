"""Jobseeker journeys through the job centre: the event log, spells, labels, splits and outcomes."""
