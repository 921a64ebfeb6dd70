"""Generic DataFrame operators with no insurance-specific logic. Rules, keys and models are passed in."""
