"""Jobs that fit individual models and score open spells."""
