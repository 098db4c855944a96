"""Betting line analysis and model evaluation against the market."""
