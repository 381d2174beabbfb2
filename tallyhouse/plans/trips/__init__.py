"""Trip analytics for a ride-hailing service."""
