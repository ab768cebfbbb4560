"""Structured Streaming jobs over the shipment status events."""
