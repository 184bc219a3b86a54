"""Models trained on and applied to the works dataset."""
