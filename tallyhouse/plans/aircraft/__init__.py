"""Month-end production backlog analysis of an aircraft order book."""
