"""Models trained on stored positions."""
