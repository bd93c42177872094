"""Sources, seeds and table publishing."""
