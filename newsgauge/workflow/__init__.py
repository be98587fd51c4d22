"""The six pipeline steps from raw CSV sources to evaluated models, and their shared workspace."""
